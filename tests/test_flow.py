"""Test the flow from raw files to data marts through the CLI, including reruns, resuming and strict mode."""

import json
import random
from pathlib import Path

import pytest

from gapscout.cli import main
from gapscout.config import Config
from gapscout.folders import Folder
from gapscout.plans.flow import STAGE_DEPENDENCIES, get_flow_status, run_flow
from gapscout.plans.journal import RunJournal
from gapscout.plans.stages import Stages
from gapscout.settings import Settings
from gapscout.sources.inputs import Inputs
from gapscout.sources.quarantine import RejectedInputError
from tests.support import (
    DEFAULT_LISTING,
    assert_same_rows,
    expected,
    files_in,
    collect_sorted,
    write_files,
)

SETTINGS_TOML = (
    'groups = [["Shopping"], ["Wine Bars"]]\ncluster_count = 2\ncluster_starts = 2\n'
)


def write_sources(folder, areas=8, listing_line="", income_line=""):
    """Write raw files for synthetic areas, each with one listing that belongs to both category groups."""
    rng = random.Random(0)
    postal_codes = range(1, areas + 1)
    records = [
        DEFAULT_LISTING
        | {"postal_code": code, "stars": code, "categories": "Shopping, Wine Bars"}
        for code in postal_codes
    ]
    income_rows = [
        f"{code},QB,{agi_stub},{rng.randint(1, 99)},{rng.randint(9, 99)},3"
        for code in postal_codes
        for agi_stub in (1, 6)
    ]
    return (
        write_files(
            folder / "listing_files",
            {"a.jsonl": [*map(json.dumps, records), listing_line]},
        ),
        write_files(
            folder / "income_files",
            {
                "a.csv": [
                    "zipcode,state,agi_stub,n1,n2,mars2",
                    *income_rows,
                    income_line,
                ]
            },
        ),
    )


def write_config(folder, settings_toml=SETTINGS_TOML):
    folder_names = ("listing_files", "income_files", "staging", "marts")
    folders_toml = "".join(
        f'{name} = "{folder.path}/{name}"\n' for name in folder_names
    )
    path = Path(folder.path, "flow.toml")
    path.write_text(f"[folders]\n{folders_toml}[settings]\n{settings_toml}")
    return str(path)


def make_stages(folder, **settings):
    return Stages(folder / "staging", folder / "marts", Settings(**settings))


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the flow to completion without interruption and return its folder."""
    folder = Folder(spark, tmp_path_factory.mktemp("flow"))
    write_sources(folder)
    main(["run", write_config(folder)])
    return folder


def test_run_applies_config(finished, capsys):
    marts_pdf = make_stages(finished).marts.read().toPandas()
    assert marts_pdf.category_group.value_counts().to_dict() == {
        "shopping": 8,
        "wine_bars": 8,
    }
    assert set(marts_pdf.cluster_id) == {0, 1}
    main(["status", write_config(finished)])
    assert "|marts|1|16|" in capsys.readouterr().out.replace(" ", "")


def test_resume_skips_completed_stages_and_matches_uninterrupted_run(
    folder, finished, monkeypatch
):
    def fail_after_partial_write(stages):
        stages.joined.replace(stages.listings.read().limit(1))
        raise InterruptedError

    write_sources(folder)
    stages = make_stages(folder)
    config_path = write_config(folder)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Stages, "build_joined", fail_after_partial_write)
        main(["run", config_path])
    completed_folders = [
        stages.city_map.folder,
        stages.listings.folder,
        stages.profiles.folder,
    ]
    mtimes_before = list(map(files_in, completed_folders))
    assert collect_sorted(get_flow_status(stages).where("stage = 'joined'")) == [
        ("joined", None, None)
    ]

    main(["run", config_path, "--resume"])
    assert list(map(files_in, completed_folders)) == mtimes_before
    assert dict(
        collect_sorted(get_flow_status(stages), "stage", "finished_in_run")
    ) == dict(zip(STAGE_DEPENDENCIES, [1, 1, 1, 2, 2, 2]))
    assert_same_rows(stages.marts.read(), make_stages(finished).marts.read())


def test_stage_row_counts_match_reference_sql(spark, folder, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    stages = make_stages(folder)
    run_flow(inputs.listing_files(), inputs.income_files(), stages)
    assert_same_rows(
        get_flow_status(stages).drop("finished_in_run"),
        expected("stage_row_counts", awkward_dir),
    )


def test_missing_source_fails_before_any_stage_runs(folder):
    with pytest.raises(FileNotFoundError, match="'income' is missing"):
        run_flow(write_sources(folder)[0], folder / "nowhere", make_stages(folder))
    assert not (folder / "staging").exists()


@pytest.mark.parametrize("options", [[], ["--resume"]], ids=["fresh", "resumed"])
def test_changed_input_overwrites_all_marts_and_republish_overwrites_one_group(
    folder, finished, options
):
    marts = make_stages(folder).marts
    for area_count in (11, 8):
        write_sources(folder, area_count)
        main(["run", write_config(folder), *options])
    assert_same_rows(marts.read(), make_stages(finished).marts.read())

    rows_before = set(collect_sorted(marts.read()))
    wine_bars_mtimes = files_in(marts.mart_folder("wine_bars"))
    main(
        [
            "republish",
            write_config(folder, SETTINGS_TOML + "anchor_quantile = 0.5"),
            "shopping",
        ]
    )
    rows_after = collect_sorted(marts.read())
    assert len(rows_after) == len(rows_before) and {
        row[0] for row in set(rows_after) - rows_before
    } == {"shopping"}
    assert files_in(marts.mart_folder("wine_bars")) == wine_bars_mtimes


def test_source_edit_with_same_file_size_triggers_rebuild(folder):
    sources = write_sources(folder)
    stages = make_stages(folder, cluster_count=1, cluster_starts=1)
    run_flow(*sources, stages)
    listing_path = Path(sources[0].path, "a.jsonl")
    listing_path.write_text(listing_path.read_text().replace("Esk", "Ulm"))
    run_flow(*sources, stages, resume=True)
    assert set(collect_sorted(stages.marts.read(), "city")) == {("ULM",)}


def test_flow_logs_income_record_count_and_rejects_invalid_kept_columns(folder, caplog):
    listing_files, income_files = write_sources(folder)
    stages = make_stages(
        folder, strict=True, kept_columns={"business_id": "string", "adress": "string"}
    )
    with caplog.at_level("INFO", "gapscout"):
        stages.build_profiles(stages.decode_income_files(income_files))
    assert "made of 16 income records" in caplog.text
    with pytest.raises(RejectedInputError, match="kept columns adress"):
        stages.decode_listing_files(listing_files)
    with pytest.raises(
        ValueError, match="the marts need these kept columns: categories"
    ):
        run_flow(listing_files, income_files, stages)


# The invalid lines are synthetic test data.
@pytest.mark.parametrize(
    ("reason", "fault"),
    [
        ("bad_listing_lines", {"listing_line": '{"name": "cut'}),
        ("null_review_counts", {"listing_line": '{"postal_code": "1"}'}),
        ("bad_income_lines", {"income_line": "1,QB,1,**,1,1"}),
        ("unknown_brackets", {"income_line": "1,QB,9,1,1,1"}),
        (
            "areas_without_returns",
            {
                "listing_line": json.dumps(DEFAULT_LISTING),
                "income_line": "10001,QB,1,0,10,0",
            },
        ),
    ],
)
def test_strict_mode_fails_on_rows_that_would_be_quarantined(folder, reason, fault):
    stages = make_stages(folder, strict=True)
    with pytest.raises(RejectedInputError, match=f"{reason}: 1 rows"):
        run_flow(*write_sources(folder, **fault), stages)
    assert not stages.marts.is_complete()


def test_run_fails_with_fewer_areas_than_clusters(folder):
    with pytest.raises(ValueError, match="at least 5 areas"):
        run_flow(*write_sources(folder, areas=4), make_stages(folder))


def test_run_does_not_resume_after_settings_change(folder):
    journal = RunJournal(folder)
    journal.finish(journal.start("first", resume=True), "profiles")
    assert (journal.start("first", resume=True), journal.finished_in("profiles")) == (
        2,
        1,
    )
    assert (journal.start("other", resume=True), journal.finished_in("profiles")) == (
        3,
        None,
    )


def test_job_writes_output_and_fails_if_path_exists(spark, folder, awkward_dir):
    command = ["job", "bracket_returns", awkward_dir, "--output", (folder / "out").path]
    main(command)
    assert_same_rows(
        spark.read.parquet((folder / "out").path),
        expected("bracket_returns", awkward_dir),
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)


def test_job_reads_groups_from_config(spark, folder, awkward_dir):
    config_path = write_config(folder, 'groups = [["Bars"]]')
    output_path = (folder / "out").path
    main(
        [
            "job",
            "group_members",
            awkward_dir,
            "--config",
            config_path,
            "--output",
            output_path,
        ]
    )
    assert set(collect_sorted(spark.read.parquet(output_path), "category_group")) == {
        ("bars",)
    }


def test_invalid_config_fails_fast_with_error_message(folder, capsys):
    with pytest.raises(SystemExit):
        main(["run", write_config(folder, "clusters = 3")])
    assert "unknown settings: clusters" in capsys.readouterr().err


def test_example_config_matches_defaults():
    assert (
        Config.load(Path(__file__).parents[1] / "flow.example.toml").settings
        == Settings()
    )


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ({"groups": [["A B"], ["A", "B"]]}, "share the slug"),
        ({"groups": ["Shopping"]}, "list of labels"),
        ({"groups": []}, "at least one"),
        ({"anchor_quantile": 95}, "between 0 and 1"),
        ({"weights": {"scarcity": -0.25}}, "negative"),
        ({"cluster_count": 0}, "positive"),
        ({"cluster_features": ["stars"]}, "cluster_features"),
        ({"kept_columns": {"stars": "string"}}, "cannot change the types"),
        ({"kept_columns": {"Name": "string"}}, "more than their case"),
        ({"kept_columns": {"hours": {"sunday": "date"}}}, "sunday must be one of"),
        ({"quantile": 0.9}, "unknown settings: quantile"),
    ],
)
def test_rejects_invalid_settings(values, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings.from_mapping(values)
