import json

import pytest
from pyarrow import parquet

from billsieve.plans.ingest import LoadSummary, drain_inbox, ingest_and_archive
from billsieve.sources.folders import Folder, folder_at
from billsieve.sources.inbox import InboxSource, archive_files, list_files, read_inbox
from billsieve.storage import materialize
from billsieve.streaming.loads import watch_inbox
from tests.helpers import Stopped, assert_rows_equal, make_invoice_text, collect_rows

EDGE_CASE_FILENAMES = [
    "810_a b.txt",
    "810_a+b.txt",
    "810_a%20b.txt",
    "810_a:b.txt",
    "810_[é*].txt",
]


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    return folder


@pytest.fixture
def archive(tmp_path):
    return tmp_path / "archive"


def read_folder_contents(folder) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in folder.rglob("*") if file.is_file()
    }


def test_drain_inbox_archives_all_invoice_files_and_ignores_others(
    spark, store, inbox, archive
):
    # The last two are synthetic malformed files: one is empty and one is not valid UTF-8.
    invoice_files = dict.fromkeys(
        EDGE_CASE_FILENAMES, make_invoice_text(1).encode()
    ) | {"810_empty.txt": b"", "810_binary.txt": b"\xff\x00"}
    ignored_files = {
        "810_a.txt.tmp": make_invoice_text(2).encode(),
        "810_A.TXT": make_invoice_text(3).encode(),
    }
    for name, content in (invoice_files | ignored_files).items():
        (inbox / name).write_bytes(content)
    (inbox / "810_folder.txt").mkdir()
    (inbox / "810_folder.txt" / "810_nested.txt").write_bytes(b"")

    assert drain_inbox(spark, str(inbox), str(archive), store) == LoadSummary(
        7, 2, 5, 5
    )
    assert drain_inbox(spark, str(inbox), str(archive), store) == LoadSummary()
    assert read_folder_contents(archive) == invoice_files
    assert read_folder_contents(inbox) == ignored_files | {"810_nested.txt": b""}
    assert_rows_equal(
        store.invoice_lines.read().select("filename"),
        [(name,) for name in EDGE_CASE_FILENAMES],
    )


def test_file_is_archived_only_after_its_lines_are_stored(
    spark, store, inbox, archive, stop_before_writing
):
    (inbox / "810_1.txt").write_text(make_invoice_text(1))
    with stop_before_writing(store.invoice_lines), pytest.raises(Stopped):
        drain_inbox(spark, str(inbox), str(archive), store)
    assert list(read_folder_contents(inbox)) == ["810_1.txt"]


def test_archiving_skips_changed_files_and_is_idempotent(spark, inbox, archive):
    for name in ("810_1.txt", "810_2.txt"):
        (inbox / name).write_text("as read")
    snapshot_df = materialize(read_inbox(spark, str(inbox)))
    (inbox / "810_2.txt").write_text("sent again meanwhile")
    for _ in range(2):
        assert archive_files(snapshot_df, str(inbox), str(archive)) == 1
    assert read_folder_contents(archive) == {"810_1.txt": b"as read"}
    assert read_folder_contents(inbox) == {"810_2.txt": b"sent again meanwhile"}
    with pytest.raises(ValueError, match="another folder"):
        archive_files(snapshot_df, str(inbox), f"file:{inbox}/")


def test_watch_inbox_archives_resent_file_without_reloading(
    spark, store, inbox, archive, tmp_path
):
    for text in (make_invoice_text(1), make_invoice_text(2), None):
        if text:
            (inbox / "810_1.txt").write_text(text)
        watch_inbox(
            spark, str(inbox), str(archive), store, str(tmp_path / "checkpoint")
        ).awaitTermination()
        assert read_folder_contents(inbox) == {}
    assert_rows_equal(store.invoice_lines.read().select("quantity"), [(1,)])
    assert read_folder_contents(archive) == {"810_1.txt": make_invoice_text(2).encode()}
    assert read_folder_contents(tmp_path / "archive-superseded") == {
        "810_1.txt": make_invoice_text(1).encode()
    }


def test_long_running_stream_resumes_failed_batch(
    spark, store, inbox, archive, tmp_path, stop_before_writing
):
    def start_stream(trigger_interval=None):
        return watch_inbox(
            spark,
            str(inbox),
            str(archive),
            store,
            str(tmp_path / "checkpoint"),
            trigger_interval,
        )

    (inbox / "810_1.txt").write_text(make_invoice_text(1))
    with stop_before_writing(store.invoice_loads), pytest.raises(
        Exception, match="Stopped"
    ):
        start_stream().awaitTermination()
    query = start_stream("100 milliseconds")
    try:
        query.processAllAvailable()
        (inbox / "810_2.tmp").write_text(make_invoice_text(2))
        (inbox / "810_2.tmp").rename(inbox / "810_2.txt")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(read_folder_contents(archive)) == ["810_1.txt", "810_2.txt"]
    assert_rows_equal(store.invoice_lines.read().select("quantity"), [(1,), (2,)])


def test_one_shot_stream_drains_files_across_multiple_partitions(
    spark, store, inbox, archive, tmp_path
):
    for number in range(2500):
        (inbox / f"810_{number}.txt").write_text(make_invoice_text(1))
    assert read_inbox(spark, str(inbox)).rdd.getNumPartitions() > 1
    watch_inbox(
        spark, str(inbox), str(archive), store, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert read_folder_contents(inbox) == {}
    assert store.invoice_lines.read().count() == 2500
    offset = json.loads(
        (tmp_path / "checkpoint" / "offsets" / "0").read_text().splitlines()[-1]
    )
    (listing,) = (tmp_path / "checkpoint" / "listings").iterdir()
    assert (
        offset == {"listing": listing.name, "tasks": 2}
        and len(parquet.read_table(listing)) == 2500
    )


def test_trigger_lists_folder_once_and_offset_references_listing(inbox, tmp_path):
    def create_reader():
        options = {
            "path": str(inbox),
            "glob": "810_*.txt",
            "listings": str(tmp_path / "listings"),
        }
        return InboxSource(options).streamReader(None)

    def read_filenames(reader, offset: dict) -> list[str]:
        batches = (
            batch
            for partition in reader.partitions({}, offset)
            for batch in reader.read(partition)
        )
        return sorted(
            name for batch in batches for name in batch["filename"].to_pylist()
        )

    reader = create_reader()
    restarted_reader = create_reader()
    assert reader.latestOffset() == reader.initialOffset()
    for name in EDGE_CASE_FILENAMES:
        (inbox / name).write_text("")
    offset = reader.latestOffset()
    (inbox / "810_later.txt").write_text("")
    assert (
        read_filenames(reader, offset)
        == read_filenames(restarted_reader, offset)
        == sorted(EDGE_CASE_FILENAMES)
    )

    restarted_reader.commit(offset)
    assert len(read_folder_contents(tmp_path / "listings")) == 1
    reader.commit(offset)
    assert read_folder_contents(tmp_path / "listings") == {}
    assert "810_later.txt" in read_filenames(reader, reader.latestOffset())


def test_one_shot_stream_also_ingests_new_files_after_failure(
    spark, store, inbox, archive, stop_before_writing
):
    def run_stream():
        watch_inbox(
            spark, str(inbox), str(archive), store, f"{store.root}/checkpoint"
        ).awaitTermination()

    (inbox / "810_1.txt").write_text(make_invoice_text(1))
    with stop_before_writing(store.invoice_lines), pytest.raises(
        Exception, match="Stopped"
    ):
        run_stream()
    (inbox / "810_2.txt").write_text(make_invoice_text(2))
    run_stream()
    assert read_folder_contents(inbox) == {}
    assert_rows_equal(store.invoice_lines.read().select("quantity"), [(1,), (2,)])


def test_many_input_partitions_produce_few_output_files(
    spark, store, inbox, archive, like_a_cluster
):
    cores = spark.sparkContext.defaultParallelism
    for number in range(20 * cores):
        (inbox / f"810_{number}.txt").write_text(make_invoice_text(1))
    ingest_and_archive(
        read_inbox(spark, str(inbox)).repartition(4 * cores),
        store,
        str(inbox),
        str(archive),
    )
    assert (
        len(read_folder_contents(archive))
        == store.invoice_lines.read().count()
        == 20 * cores
    )
    assert len(store.invoice_lines.read().inputFiles()) <= cores


def test_list_files_returns_same_metadata_as_read_inbox(spark, inbox):
    assert list_files(spark, str(inbox)).isEmpty()
    for size, name in enumerate([*EDGE_CASE_FILENAMES, ".hidden", "two\nlines"]):
        (inbox / name).write_text("é" * size)
    (inbox / "810_folder.txt").mkdir()
    expected = collect_rows(read_inbox(spark, str(inbox), "*").drop("text"))
    assert len(expected) == 7
    assert_rows_equal(list_files(spark, str(inbox)), expected)


def test_mounted_folder_behaves_like_generic_folder(inbox, archive):
    (inbox / "810_folder.txt").mkdir()
    with folder_at(str(inbox)) as source, folder_at(
        str(archive), create=True
    ) as target:
        generic_folders = [
            Folder(folder.filesystem, folder.path) for folder in (source, target)
        ]
        for writer, destination in ((source, target), generic_folders):
            for name in EDGE_CASE_FILENAMES:
                writer.write(name, b"longer at first")
                writer.write(name, b"abc")
            for reader in (source, generic_folders[0]):
                assert sorted(reader.names()) == sorted(EDGE_CASE_FILENAMES)
                assert list(reader.sizes(lambda name: ":" in name)) == [
                    ("810_a:b.txt", 3)
                ]
                assert (
                    reader.state("810_folder.txt")
                    is reader.state("810_missing.txt")
                    is None
                )
                for name in EDGE_CASE_FILENAMES:
                    assert (reader.read(name), reader.state(name)) == (
                        b"abc",
                        writer.state(name),
                    )
            for name in EDGE_CASE_FILENAMES:
                writer.move(name, destination)
            assert (read_folder_contents(inbox), read_folder_contents(archive)) == (
                {},
                dict.fromkeys(EDGE_CASE_FILENAMES, b"abc"),
            )
