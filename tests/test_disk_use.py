"""Check that jobs limit their output file count and clean up stale intermediate data."""

from collections import Counter
from pathlib import Path

import pytest

from riskweave.operators import components
from riskweave.storage.sinks import FolderSink


def test_connected_components_retains_only_last_two_iterations(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(components, "scratch_folder", lambda *_: str(tmp_path))
    edges = spark.range(40).selectExpr("id", "id + 1 AS next")
    result = components.connected_components(edges).collect()
    assert sorted(result) == [(node, 0) for node in range(1, 41)]
    iterations = sorted(int(folder.name.split("_")[1]) for folder in tmp_path.iterdir())
    assert len(iterations) == 2 and iterations[0] > 0


@pytest.mark.parametrize(("task_bytes", "is_split"), [("64m", False), ("20k", True)])
def test_batch_writes_one_file_per_partition_unless_oversized(
    spark, tmp_path, configure, task_bytes, is_split
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes})
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "least(id % 500, 3) AS folder"
    )
    df.write.parquet(f"{tmp_path}/input")
    sink = FolderSink(f"{tmp_path}/output", ("folder",))
    writer = sink.writer(
        spark.readStream.schema(df.schema).parquet(f"{tmp_path}/input")
    )
    writer = writer.option("checkpointLocation", f"{tmp_path}/progress").trigger(
        availableNow=True
    )
    writer.start().awaitTermination()

    assert sorted(sink.read(spark, df.schema).collect()) == df.collect()
    file_counts = Counter(
        file.parent.name for file in Path(sink.path).glob("*/*.parquet")
    )
    assert (file_counts["folder=3"] > 1) == is_split
    assert is_split or set(file_counts.values()) == {1}
