SELECT topic,
       row_number() OVER (
           PARTITION BY topic ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC, message_id DESC
       )::INT AS recency,
       message_id, topic_partition, topic_offset, sent_at, payload
FROM (SELECT DISTINCT * FROM topic_messages)
QUALIFY recency <= 10
