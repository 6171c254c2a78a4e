-- Test-split receipt images ranked by path, compared component by component
-- (split at '/'), each component by code point; no limit keeps all.
WITH images AS (
    SELECT image_path
    FROM image_files
    WHERE starts_with(image_path, 'test/img/')
      AND lower(regexp_extract(regexp_extract(image_path, '[^/]*$', 0), '^.+\.([^.]*)$', 1))
          IN ('jpg', 'jpeg', 'png', 'bmp', 'tif', 'tiff')
)
SELECT image_path AS receipt_id, image_path,
       row_number() OVER (ORDER BY string_split(image_path, '/'))::BIGINT AS rank
FROM images
