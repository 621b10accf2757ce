"""End-to-end tests that run the CLI commands on plain input files."""

import json
import re
from pathlib import Path

import pytest

from awardlake import cli
from awardlake.plans import producer
from awardlake.sources import catalog, message_folder, zones
from tests.support import to_multiset, list_data_files

RECORDS = [
    {
        "Year": 1903,
        "Category": "Physics",
        "Sex": "Female",
        "Birth Country": "X",
        "New": [1],
    },
    {"Year": "1911", "Category": "Peace", "Birth Country": ""},
    {"Year": "N/A", "Birth Country": "X"},
]
DECADES = [("1900", "Physics"), ("1910", "Peace"), (None, None)]


@pytest.fixture
def run(spark, tmp_path):
    """Seed ``input`` with one JSON file and return a CLI runner that resolves ``./`` to ``tmp_path``."""
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "first.json").write_text(json.dumps(RECORDS))
    return lambda command: cli.main(command.replace("./", f"{tmp_path}/").split())


def decades(spark, database: str):
    summary_df = spark.table(f"{database}.laureates_by_decadal")
    return to_multiset(summary_df.select("decade", "category", "total_laureates"))


def test_rerun_ingests_only_new_files(spark, tmp_path, run):
    database = catalog.create_scratch_database(spark)
    command = f"run --input ./input --lake ./lake --database {database}"
    run(command)
    assert decades(spark, database) == to_multiset((*group, 1) for group in DECADES)

    (tmp_path / "input" / "second.json").write_text(json.dumps(RECORDS))
    (tmp_path / "input" / "broken.json").write_text("[{")
    run(command)
    assert decades(spark, database) == to_multiset((*group, 2) for group in DECADES)
    assert spark.table(f"{database}.laureates").filter("New = array(1L)").count() == 2


def test_stages_can_run_individually(spark, tmp_path, run):
    database = catalog.create_scratch_database(spark)
    run("publish --input ./input --stream ./stream")
    run(
        "deliver --stream ./stream --raw ./raw --errors ./errors --checkpoint ./progress"
    )
    run(
        f"to-parquet --raw ./raw --output ./columns --database {database} --table columns"
    )
    run("backfill --input ./input --raw ./raw")
    run("compact --raw ./raw --retired ./retired")
    run(
        f"crawl-raw --raw ./raw --database {database} --table awards --profile ./profile"
    )
    run(
        f"retain --raw ./raw --database {database} --table awards --profile ./profile --archive ./archive"
    )
    run(
        f"summarize decade --database {database} --table awards --output-path ./out/laureates_by_decadal"
    )
    refresh_command = (
        f"refresh country --database {database} --table awards --through 2999-12-31"
    )
    run(f"{refresh_command} --progress ./counts --output-path ./out/countries")
    run(f"crawl-processed --root ./out --database {database}")

    assert decades(spark, database) == to_multiset((*group, 2) for group in DECADES)
    countries_df = spark.table(f"{database}.countries").select(
        "birth_country", "category", "total_laureates"
    )
    assert to_multiset(countries_df) == to_multiset(
        [("X", "Physics", 2), ("X", None, 2)]
    )
    assert to_multiset(
        spark.table(f"{database}.columns").select("Year")
    ) == to_multiset([("1903",), ("1911",), ("N/A",)])
    lines = zones.read_lines(spark, str(tmp_path / "raw")).collect()
    assert sorted(row.line for row in lines) == sorted(map(json.dumps, RECORDS * 2))
    assert len(list_data_files(tmp_path / "raw")) == len(
        {row.processing_date for row in lines}
    )


def test_live_table_reflects_latest_published_messages(tmp_path, run, capsys):
    for sex in ("first guess", "corrected"):
        (tmp_path / "input" / "first.json").write_text(
            json.dumps([{"Full Name": "A", "Sex": sex}])
        )
        run("publish --input ./input --stream ./stream")
        run("live awards --stream ./stream --path ./awards")
        stdout = capsys.readouterr().out
        assert re.findall("first guess|corrected", stdout) == [sex]


def test_resent_messages_from_both_producers_are_deduplicated(spark, tmp_path, run):
    stream_path = str(tmp_path / "stream")
    for publish_command in ("publish", "watch --checkpoint ./watcher"):
        run(f"{publish_command} --input ./input --stream ./stream")
        producer.send(
            message_folder.read_messages(spark, stream_path).selectExpr(
                "*", "'records' AS topic"
            ),
            stream_path,
        )
        run(
            "deliver-numbered --stream ./stream --raw ./raw --errors ./errors --checkpoint ./progress"
        )
    lines = zones.read_lines(spark, str(tmp_path / "raw")).collect()
    assert sorted(row.line for row in lines) == sorted(map(json.dumps, RECORDS * 2))


def test_json_lines_are_delivered_through_named_transform(spark, tmp_path, run):
    (tmp_path / "input" / "first.json").write_text("\n".join(map(json.dumps, RECORDS)))
    run("watch --lines --input ./input --stream ./stream --checkpoint ./watcher")
    run(
        "deliver-routed --stream ./stream --raw ./raw --errors ./errors --checkpoint ./progress "
        "--transform awardlake.operators.answers:by_arrival_date --partition-keys processing_date"
    )
    lines = zones.read_lines(spark, str(tmp_path / "raw")).collect()
    assert sorted(row.line for row in lines) == sorted(map(json.dumps, RECORDS))


def test_query_command_writes_parquet_output(spark, tmp_path, odd_dir, run):
    run(f"query year_to_decade --data-dir {odd_dir} --output ./years")
    assert (
        spark.read.parquet(str(tmp_path / "years"))
        .filter("year = '1919.9'")
        .first()
        .decade
        == "1910"
    )


def test_docs_list_every_query_with_its_module():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    documented = dict(re.findall(r"^\| `(\w+)` \| `(\w+\.\w+)` \|", docs, re.MULTILINE))
    queries = cli.table_queries()
    assert documented == {
        name: query.__module__.removeprefix("awardlake.")
        for name, query in queries.items()
    }
