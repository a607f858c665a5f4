SELECT call_id, subject, count(*) AS hits,
       to_json(list({'rank': hit_no, 'title': title, 'link': link} ORDER BY hit_no))::VARCHAR AS digest
FROM {{news_search_hits}}
GROUP BY call_id, subject
