-- Every test-split receipt image under every mode whose OCR backend is available.
WITH images AS (
    SELECT image_path
    FROM image_files
    WHERE starts_with(image_path, 'test/img/')
      AND lower(regexp_extract(regexp_extract(image_path, '[^/]*$', 0), '^.+\.([^.]*)$', 1))
          IN ('jpg', 'jpeg', 'png', 'bmp', 'tif', 'tiff')
)
SELECT image_path AS receipt_id, mode, position, ocr_backend, use_model
FROM images CROSS JOIN eval_modes
WHERE ocr_backend IN ('detector', 'multimodal')
