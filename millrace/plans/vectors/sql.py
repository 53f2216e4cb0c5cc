"""DuckDB reference SQL for the vector queries that do not train a model."""

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_BINARY_VECTORS_CTE = f"""
WITH shaped AS (
    SELECT line_id, TRY_CAST(regexp_extract(line, '[^ ]+') AS DOUBLE) AS tag,
           regexp_extract_all(line, '([0-9]+):', 1)::DOUBLE[] AS ix,
           TRY_CAST(regexp_extract_all(line, ':([^ ]+)', 1) AS DOUBLE[]) AS v
    FROM libsvm_lines WHERE file_name = 'binary' AND regexp_full_match(line, ' *{_NUMBER_PATTERN}( +[0-9]+:{_NUMBER_PATTERN})* *')
), vectors AS (
    SELECT *, tag::INTEGER AS label FROM shaped
    WHERE tag IN (0, 1)
      AND list_filter(ix, lambda x, i: x > 40 OR x <= coalesce(ix[i - 1], 0) OR NOT isfinite(v[i])) = []
)"""

LIBSVM_STANDARD_SCALE = f"""{_BINARY_VECTORS_CTE}, cells AS (
    SELECT line_id, i::INTEGER AS feature_index, label, coalesce(v[list_position(ix, i)], 0) AS raw_value
    FROM vectors, range(1, 41) features(i)
)
SELECT *, coalesce(raw_value / nullif(stddev_samp(raw_value) OVER w, 0), 0) AS scaled_value,
       coalesce((raw_value - avg(raw_value) OVER w) / nullif(stddev_samp(raw_value) OVER w, 0), 0) AS centered_value
FROM cells WINDOW w AS (PARTITION BY feature_index)"""

NORMALIZE_VECTORS = f"""{_BINARY_VECTORS_CTE}
SELECT line_id, i::INTEGER AS feature_index, r / sqrt(sum(r * r) OVER (PARTITION BY line_id)) AS unit_value
FROM (SELECT *, x / max(abs(x)) OVER (PARTITION BY line_id) AS r
      FROM (SELECT line_id, unnest(ix) AS i, unnest(v) AS x FROM vectors) WHERE x <> 0)"""

NEAREST_VECTORS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND list_filter(embedding, lambda x: x <> 0) <> []
), compared AS (
    SELECT usable.vec_id,
           list_dot_product(usable.v, q.v) / sqrt(list_dot_product(usable.v, usable.v) * list_dot_product(q.v, q.v))
               AS similarity
    FROM usable JOIN (FROM usable ORDER BY vec_id LIMIT 1) q ON q.vec_id <> usable.vec_id
)
SELECT *, row_number() OVER (ORDER BY similarity DESC, vec_id)::INTEGER AS place FROM compared QUALIFY place <= 40"""
