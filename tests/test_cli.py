"""Tests for the CLI, scope validation and session helpers."""

from types import SimpleNamespace

import pytest

from careflow.catalog import JOBS
from careflow.cli import main
from careflow.errors import ConfigurationError
from careflow.scope import Scope
from careflow.session import get_shared_dir
from careflow.sources.landing import resolve_scope
from tests.builders import make_admission


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    listed_jobs = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert listed_jobs == list(JOBS)


def test_layers_analysis_and_query_commands_end_to_end(spark, small_dir, lake, capsys):
    layers_args = ["layers", "--data", small_dir, "--base", lake.base]
    assert main([*layers_args, "--only", "gold"]) == 1
    assert "silver/internacoes" in capsys.readouterr().err
    assert main([*layers_args, "--only", "bronze"]) == 0
    assert main([*layers_args, "--resume"]) == 0
    assert capsys.readouterr().out.count("true") == 3
    assert main(["analyse", "--base", lake.base]) == 0
    assert "top_feature" in capsys.readouterr().out
    query = "SELECT concat('months=', count(*)) FROM sazonalidade_mensal"
    assert main(["sql", "--base", lake.base, query]) == 0
    assert "months=4" in capsys.readouterr().out
    assert (
        main(["ask", "--base", lake.base, "Which 3 months had the most admissions?"])
        == 0
    )
    assert capsys.readouterr().out.count("mes_competencia") == 3


def test_job_applies_scope_and_does_not_overwrite_output(spark, land, tmp_path):
    data_dir = land(
        admissions=[make_admission(), make_admission(uf_zi="330455", mes_cmpt="03")]
    )
    output_dir = tmp_path / "series"
    command = [
        "job",
        "seasonality_series",
        "--data",
        data_dir,
        "--state",
        "RJ",
        "--months",
        "3",
    ]
    assert main([*command, "--output", str(output_dir), "--format", "csv"]) == 0
    (csv_path,) = output_dir.glob("*.csv")
    assert csv_path.read_text().splitlines()[1:] == ["03,1,Mar,1,1"]
    assert main([*command, "--output", str(output_dir)]) == 1
    assert csv_path.exists()


def test_job_rejects_unsupported_option(spark, small_dir, capsys):
    assert main(["job", "patient_flows", "--data", small_dir, "--year", "2023"]) == 1
    assert "takes no scope" in capsys.readouterr().err


@pytest.mark.parametrize(
    "fault", [{"state": "ZZ"}, {"months": ()}, {"months": (13,)}, {"year": 24}]
)
def test_invalid_scope_raises(fault):
    with pytest.raises(ConfigurationError):
        Scope(**fault)


def test_landed_states_take_precedence_over_official_codes(spark, land):
    data_dir = land(states=[{"uf": "RJ", "codigo_uf": "77"}])
    codes = [
        resolve_scope(spark, data_dir, state, 2024, [1]).state_code
        for state in ("RJ", "MG")
    ]
    assert codes == ["77", "31"]


@pytest.mark.parametrize("folder", [None, "hdfs://cluster/shared"])
def test_cluster_uses_configured_checkpoint_dir_without_local_fallback(folder):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": folder}
    )
    if folder:
        assert get_shared_dir(session) == folder
    else:
        with pytest.raises(ConfigurationError):
            get_shared_dir(session)
