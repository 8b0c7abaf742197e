files AS (SELECT path, batch_date, decode(content, 'replace') AS content FROM versions)
