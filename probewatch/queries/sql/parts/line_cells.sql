-- Every field of every line, read as each type it could have.
SELECT *,
       if(regexp_full_match(text, '[+-]?[0-9]+'), text, NULL) AS integer_text,
       if(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), text, NULL)
           AS number_text,
       TRY_CAST(integer_text AS BIGINT) AS whole,
       TRY_CAST(number_text AS DOUBLE) AS unrounded,
       TRY_CAST(number_text AS DECIMAL(18, 2)) AS rounded,
       if(regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d'
                                  || '(\.\d{1,6})?(Z|[+-]\d\d(:\d\d)?)?'),
          TRY_CAST(text || if(regexp_matches(text[20:], '[Z+-]'), '', '+00') AS TIMESTAMPTZ),
          NULL) AS instant
FROM (SELECT * EXCLUDE (fields),
             len(fields) AS field_count,
             unnest(fields) AS text,
             generate_subscripts(fields, 1) AS position
      FROM {{split_lines}})
