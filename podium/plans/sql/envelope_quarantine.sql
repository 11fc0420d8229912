-- Invalid topic messages with the first reason that applies.
WITH raw AS (SELECT partition, "offset", try(decode(value)) AS s FROM score_topic WHERE value IS NOT NULL),
parsed AS (
  SELECT partition, "offset", s,
         CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END AS is_object
  FROM raw),
fields AS (
  SELECT partition, "offset", is_object,
         CASE WHEN is_object THEN json_type(s, '$.type') END AS type_kind,
         CASE WHEN is_object THEN json_extract_string(s, '$.type') END AS type,
         CASE WHEN is_object THEN json_type(s, '$.data') END AS data_kind,
         CASE WHEN is_object THEN json_extract(s, '$.data') END AS data
  FROM parsed),
reasons AS (
  SELECT partition, "offset", CASE
    WHEN NOT is_object THEN 'malformed'
    WHEN type_kind IS DISTINCT FROM 'VARCHAR' THEN 'no_type'
    WHEN type NOT IN ('name', 'score', 'nationality') THEN 'unknown_type'
    WHEN data_kind IS DISTINCT FROM 'ARRAY' THEN 'no_data'
    WHEN NOT coalesce(list_bool_and(list_transform(from_json(data, '["JSON"]'),
           lambda e: json_type(e) IN ('NULL', CASE WHEN type = 'score' THEN 'BIGINT' ELSE 'VARCHAR' END,
                                 CASE WHEN type = 'score' THEN 'UBIGINT' ELSE 'VARCHAR' END))), true)
      THEN 'bad_element'
  END AS reason FROM fields)
SELECT partition, "offset", reason FROM reasons WHERE reason IS NOT NULL
