"""Intermediate tables of the corpus operators."""

from farebox.llm.frames import written


def test_numbers_stored_as_bytes_take_less_room(spark, tmp_dir):
    import pyarrow.parquet as pq

    # Small numbers of four bytes each, as texts are stored: half of the bytes are zero.
    rows = spark.range(2_000).selectExpr("id", "unhex(array_join(transform(sequence(1, 200), x -> lpad(hex(pmod(hash(id, x), 50000)), 8, '0')), '')) as codes")
    stored = written(rows, "codes")
    assert stored.count() == 2_000 and stored.exceptAll(rows).count() == 0
    sizes = [pq.read_metadata(x.removeprefix("file://")).row_group(0).column(1) for x in stored.inputFiles()]
    assert sum(x.total_compressed_size for x in sizes) < 0.7 * sum(x.total_uncompressed_size for x in sizes)
