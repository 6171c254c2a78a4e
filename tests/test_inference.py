"""Caller-supplied models are built once per Python worker, not once per task."""

import os
import tempfile

from pyspark.sql import functions as F

from billfold.operators.inference import recognize_images


def test_model_built_once_per_worker(spark):
    folder = tempfile.mkdtemp(prefix="builds-")

    def factory(folder=folder):
        open(os.path.join(folder, f"{os.getpid()}-{len(os.listdir(folder))}"), "w").close()
        return lambda content, fmt: '{"lines": []}'

    images = spark.range(64).select(
        F.format_string("test/img/%03d.png", "id").alias("image_path"),
        F.lit("png").alias("format"),
        F.lit(b"\x89PNG").alias("content"),
    ).repartition(16)
    for _ in range(2):
        out = recognize_images(images, factory).collect()
        assert len(out) == 64 and all(r["error"] is None for r in out)
    builds = os.listdir(folder)
    workers = {b.split("-")[0] for b in builds}
    assert len(builds) == len(workers)
