"""Streaming seed intake over a folder of plain seed files: each URL keeps
the least file that listed it, and files landing after a restart are read
once."""

from __future__ import annotations

import gzip
import os

from webframes.session import scratch_dir
from webframes.streaming.jobs import seed_intake


def write(path, lines, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as f:
        f.write(data)


def test_seed_intake_names_files_and_survives_restart(spark):
    base = scratch_dir(spark, "intake-test")
    folder, log, ckpt = f"{base}/watched", f"{base}/log", f"{base}/ckpt"
    # Made-up seed lists for the test.
    write(f"{folder}/in/b.txt", ["http://a.example/", "\thttp://b.example/ ", ""])
    write(f"{folder}/url/2/part-r-00000", ["\thttp://a.example/", "http://c.example/"])
    first = dict(seed_intake(spark, folder, log, ckpt).collect())
    assert first == {"http://a.example/": "in/b.txt", "http://b.example/": "in/b.txt",
                     "http://c.example/": "url/2/part-r-00000"}
    write(f"{folder}/in/a.txt.gz", ["http://c.example/", "http://d.example/"], compress=True)
    again = dict(seed_intake(spark, folder, log, ckpt).collect())
    assert again == {"http://a.example/": "in/b.txt", "http://b.example/": "in/b.txt",
                     "http://c.example/": "in/a.txt.gz", "http://d.example/": "in/a.txt.gz"}


def test_seed_lists_written_together(spark):
    base = scratch_dir(spark, "intake-test")
    # Made-up seed lists, with names that partition folders and paths must escape.
    names = ["in/a=b%2F+ü.txt", "in/a b.txt", "url/1/part-r-00000"]
    rows = [(f"http://{k}.example/", n) for i, n in enumerate(names) for k in (i, "all")]
    (spark.createDataFrame(rows, "line string, seed_file string").write.partitionBy("seed_file").text(f"{base}/watched"))
    found = dict(seed_intake(spark, f"{base}/watched", f"{base}/log", f"{base}/ckpt", name_by="partition").collect())
    assert found == {"http://0.example/": names[0], "http://1.example/": names[1], "http://2.example/": names[2],
                     "http://all.example/": names[1]}
