WITH rankings AS (
    SELECT DISTINCT call_id, subject, regexp_extract_all(body, 'https?://[^ \t\n\r\f\v]+') AS links
    FROM provider_responses
    WHERE kind = 'ranking' AND status = 200
), titles AS (
    SELECT subject, link, title FROM {{news_search_hits}}
    QUALIFY row_number() OVER (PARTITION BY subject, link ORDER BY call_id, hit_no) = 1
)
SELECT call_id, link_no, subject, link, title, coalesce(article_text, 'no content found') AS article_text
FROM (SELECT call_id, subject, unnest(links) AS link, generate_subscripts(links, 1)::INT AS link_no FROM rankings)
LEFT JOIN titles USING (subject, link)
LEFT JOIN {{article_text_extract}} USING (link)
