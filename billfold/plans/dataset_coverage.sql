-- Coverage problems of the test split: images without a label or box file,
-- labels and box files without an image, and files sharing a stem with
-- another file of the same kind.  Stems compare case-sensitively.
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
),
files AS (
    SELECT kind, path, regexp_extract(name, '^(.+?)(\.[^.]*)?$', 1) AS stem
    FROM named
    WHERE (kind = 'image' AND ext IN ('jpg', 'jpeg', 'png', 'bmp', 'tif', 'tiff'))
       OR (kind = 'label' AND ext IN ('json', 'txt'))
       OR (kind = 'box' AND ext = 'txt')
),
problems AS (
    SELECT kind, 'no_label' AS problem, path, stem FROM files f
    WHERE kind = 'image' AND NOT EXISTS (SELECT 1 FROM files g WHERE g.kind = 'label' AND g.stem = f.stem)
    UNION ALL
    SELECT kind, 'no_box', path, stem FROM files f
    WHERE kind = 'image' AND NOT EXISTS (SELECT 1 FROM files g WHERE g.kind = 'box' AND g.stem = f.stem)
    UNION ALL
    SELECT kind, 'orphan', path, stem FROM files f
    WHERE kind <> 'image' AND NOT EXISTS (SELECT 1 FROM files g WHERE g.kind = 'image' AND g.stem = f.stem)
    UNION ALL
    SELECT kind, 'shared_stem', path, stem FROM files f
    WHERE EXISTS (SELECT 1 FROM files g WHERE g.kind = f.kind AND g.stem = f.stem AND g.path <> f.path)
)
SELECT kind, problem, path, stem FROM problems
