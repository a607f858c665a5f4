SELECT topic, topic_partition, count(DISTINCT message_id) AS messages,
       count(*) - count(DISTINCT message_id) AS redeliveries,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset, max(sent_at) AS latest_at
FROM topic_messages
GROUP BY topic, topic_partition
