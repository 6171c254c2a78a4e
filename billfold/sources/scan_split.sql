-- Image, label and box files of the test split by kind.
WITH listing AS (
    SELECT 'image' AS kind, image_path AS path FROM image_files WHERE starts_with(image_path, 'test/img/')
    UNION ALL
    SELECT 'label', label_path FROM label_files WHERE starts_with(label_path, 'test/entities/')
    UNION ALL
    SELECT 'box', box_path FROM box_files WHERE starts_with(box_path, 'test/box/')
),
named AS (
    SELECT kind, path, regexp_extract(path, '[^/]*$', 0) AS name,
           lower(regexp_extract(regexp_extract(path, '[^/]*$', 0), '^.+\.([^.]*)$', 1)) AS ext
    FROM listing
)
SELECT kind, path, 'test' AS split, regexp_extract(name, '^(.+?)(\.[^.]*)?$', 1) AS stem
FROM named
WHERE (kind = 'image' AND ext IN ('jpg', 'jpeg', 'png', 'bmp', 'tif', 'tiff'))
   OR (kind = 'label' AND ext IN ('json', 'txt'))
   OR (kind = 'box' AND ext = 'txt')
