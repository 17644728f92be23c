import gzip

from millrace.sources.text import read_lines_after_header, read_numbered_lines
from tests.support import collect_sorted_tuples


def test_line_numbers_and_ids_are_independent_of_input_splits(spark, tmp_path):
    lines = [f"line {i}" * (i % 4) for i in range(400)]
    (tmp_path / "plain.csv").write_text("\r\n".join(lines), newline="")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "0")

    numbered_lines = collect_sorted_tuples(
        read_numbered_lines(small_split_session, tmp_path)
    )
    paths = [f"file:{tmp_path}/{name}" for name in ("packed.csv.gz", "plain.csv")]
    expected = [(path, *line) for path in paths for line in enumerate(lines, start=1)]
    assert sorted(row[1:] for row in numbered_lines) == expected
    assert len({line_id for line_id, *_ in numbered_lines}) == len(expected)
    assert collect_sorted_tuples(read_numbered_lines(spark, tmp_path)) == numbered_lines


def test_skips_only_header_and_reads_other_lines_verbatim(spark, tmp_path):
    lines = [
        '"quoted, and never closed',
        " padded ",
        "# no comment",
        "back\\slash\t",
        "header",
        '""',
    ] * 100
    (tmp_path / "plain.csv").write_text("\n".join(["header", *lines]))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    assert collect_sorted_tuples(
        read_lines_after_header(small_split_session, tmp_path), "raw_line"
    ) == sorted(zip(lines))
