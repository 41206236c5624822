"""Ordered text outputs stay ordered across part files, on tables large enough for several."""

import glob


def _lines(folder):
    out, files = [], sorted(glob.glob(f"{folder}/part-*"))
    for f in files:
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out, len(files)


def test_bucket_files_are_ordered_by_phone(spark, data_root, scratch):
    from lineflow.plans import access

    result = access.traffic_by_phone_bucketed_job(spark, f"{data_root}/sf0.01", f"{scratch}/tb")
    counts = {r.bucket: r["count"] for r in result.groupBy("bucket").count().collect()}
    for bucket, expected in counts.items():
        lines, _ = _lines(f"{scratch}/tb/lines/bucket={bucket}")
        phones = [line.split(",")[0].encode("utf-8") for line in lines]
        assert phones == sorted(phones) and len(phones) == expected
