SELECT subject AS link, coalesce(try_cast(body AS JSON) ->> '$.objects[0].text', 'no content found') AS article_text
FROM provider_responses
WHERE kind = 'article' AND status = 200 AND subject IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, call_id DESC) = 1
