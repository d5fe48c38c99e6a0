-- The point table after loading every delivery: one row per good line, from its first delivery.
WITH firsts AS (
  SELECT * FROM sample_lines
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at, line_id) = 1
    AND received_at = min(received_at) OVER (PARTITION BY file_name)),
t AS (SELECT file_name, line_no, received_at, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS txt FROM firsts),
g AS (SELECT file_name, line_no, received_at,
             regexp_extract(txt, '^(-?[0-9]+)[ \t]*\|[ \t]*\{(.*)\}$', 1) AS id_s,
             regexp_extract(txt, '^(-?[0-9]+)[ \t]*\|[ \t]*\{(.*)\}$', 2) AS inner_s
      FROM t
      WHERE txt <> '' AND txt <> '\.' AND NOT regexp_matches(txt, '[^\x00-\x7F]')
        AND regexp_matches(txt, '^(-?[0-9]+)[ \t]*\|[ \t]*\{(.*)\}$')),
k AS (SELECT file_name, line_no, received_at, TRY_CAST(id_s AS BIGINT) AS pid,
             CASE WHEN inner_s = '' THEN []::VARCHAR[]
                  ELSE list_transform(string_split(inner_s, ','), lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')) END AS toks
      FROM g)
SELECT pid,
       list_transform(toks, lambda x: CASE WHEN upper(x) = 'NULL' THEN NULL
                                           WHEN upper(x) = 'NAN' THEN 'nan'::DOUBLE
                                           WHEN upper(x) IN ('INFINITY', '+INFINITY') THEN 'inf'::DOUBLE
                                           WHEN upper(x) = '-INFINITY' THEN '-inf'::DOUBLE
                                           ELSE TRY_CAST(x AS DOUBLE) END) AS points,
       file_name, line_no::INTEGER AS line_no, received_at
FROM k
WHERE pid IS NOT NULL
  AND len(list_filter(toks, lambda x: NOT (regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                                           OR regexp_matches(upper(x), '^(NULL|NAN|[+-]?INFINITY)$')))) = 0
