-- Detector responses flattened to ordered lines: blocks in order, null and
-- empty blocks skipped, line_no counted from 0 across blocks, text stripped
-- of Python whitespace at both ends.
WITH responses AS (
    SELECT DISTINCT ON (response_id) response_id, image_path, blocks
    FROM ocr_responses
    WHERE backend = 'detector' AND error IS NULL
),
flat AS (
    SELECT response_id, image_path,
           flatten(list_filter(blocks, lambda b: b IS NOT NULL AND len(b) > 0)) AS lines
    FROM responses
)
SELECT response_id, image_path, (i - 1)::INTEGER AS line_no,
       regexp_replace(lines[i].text,
           '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS text,
       lines[i].confidence AS confidence, lines[i].bbox AS bbox
FROM flat, range(1, len(lines) + 1) AS t(i)
