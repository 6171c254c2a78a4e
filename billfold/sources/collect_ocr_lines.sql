-- One final outcome per image and backend, flattened to ordered lines.
-- The winner is the latest successful attempt (ties by larger response_id);
-- with no success the pair fails with the latest attempt's error.  Detector
-- lines keep blank text; transcript lines are the trimmed, non-blank texts of
-- the reply's "lines" array, cut from its first '{' to its last '}'.
WITH attempts AS (
    SELECT DISTINCT ON (response_id) * FROM ocr_responses
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY image_path, backend
                                 ORDER BY (error IS NULL) DESC, received_at DESC, response_id DESC) AS rn
    FROM attempts
),
final AS (
    SELECT *,
           CASE WHEN backend = 'multimodal' AND error IS NULL AND strpos(reply, '{') > 0
                 AND length(reply) - strpos(reverse(reply), '}') + 1 >= strpos(reply, '{')
                THEN substr(reply, strpos(reply, '{'),
                            length(reply) - strpos(reverse(reply), '}') + 2 - strpos(reply, '{'))
           END AS span
    FROM ranked
    WHERE rn = 1
),
valid AS (
    SELECT *, CASE WHEN json_valid(span) THEN span END AS valid_span FROM final
),
checked AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN error
                WHEN backend = 'multimodal' AND span IS NULL
                    THEN 'transcript reply holds no JSON object'
                WHEN backend = 'multimodal' AND coalesce(json_type(valid_span) <> 'OBJECT', true)
                    THEN 'transcript reply holds malformed JSON'
           END AS failure
    FROM valid
),
detector AS (
    SELECT image_path, backend,
           flatten(list_filter(blocks, lambda b: b IS NOT NULL AND len(b) > 0)) AS lines
    FROM checked
    WHERE failure IS NULL AND backend = 'detector'
),
transcript AS (
    SELECT image_path, backend,
           list_filter(
               list_transform(
                   coalesce(CAST(json_extract(valid_span, '$.lines') AS JSON[]), []),
                   lambda e: regexp_replace(coalesce(json_extract_string(e, '$.text'), ''),
                       '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
                       '', 'g')),
               lambda t: t <> '') AS texts
    FROM checked
    WHERE failure IS NULL AND backend = 'multimodal'
)
SELECT image_path, backend, (i - 1)::INTEGER AS line_no,
       regexp_replace(lines[i].text,
           '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS text,
       lines[i].confidence AS confidence, lines[i].bbox AS bbox, NULL::VARCHAR AS error
FROM detector, range(1, len(lines) + 1) AS t(i)
UNION ALL
SELECT image_path, backend, (i - 1)::INTEGER, texts[i], 1.0::DOUBLE, []::DOUBLE[][], NULL::VARCHAR
FROM transcript, range(1, len(texts) + 1) AS t(i)
UNION ALL
SELECT image_path, backend, NULL::INTEGER, NULL::VARCHAR, NULL::DOUBLE, NULL::DOUBLE[][], failure
FROM checked
WHERE failure IS NOT NULL
