import pytest

from tallyweave import cli
from tallyweave.functions.dates import FiscalYears
from tallyweave.named_queries import discover_queries
from tests import tables as t

pytestmark = pytest.mark.usefixtures("free_names")


def test_layer_commands_run_end_to_end(tmp_path, capsys):
    events = [t.make_event(1), t.make_event(2, event_type="RENT", amount_usd=30.0)]
    source = t.write_raw_tables(tmp_path / "in", business_events=events)
    raw, cleansed, warehouse, export = (
        str(tmp_path / name) for name in ("raw", "cleansed", "warehouse", "export")
    )
    for command in [
        ["post", source, raw],
        ["audit", raw],
        ["load", raw, cleansed],
        ["reload", raw, cleansed, "2025-03"],
        ["build", cleansed, warehouse, "--years", "2025-2025", "--with-totals"],
        ["test", warehouse],
        ["dashboard", warehouse, export],
        ["query", "trial_balance", cleansed, "--output", export + "/trial_balance"],
        ["report", warehouse, export],
    ]:
        assert cli.main(command) == 0
    assert "|FY2025|100.00|0.00|100.00|30.00|70.00|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_errors_exit_nonzero_and_print_to_stderr(awkward_dir, tmp_path, capsys):
    assert cli.main(["audit", awkward_dir]) == 1
    assert "failed its audit" in capsys.readouterr().err
    assert cli.main(["report", str(tmp_path), str(tmp_path)]) == 1
    assert "no warehouse" in capsys.readouterr().err
    assert cli.main(["query", "trial_balance", str(tmp_path)]) == 1
    assert "there is no table at" in capsys.readouterr().err


def test_query_accepts_years_and_as_of_options_where_supported(tmp_path, capsys):
    data_dir = t.write_raw_tables(
        tmp_path,
        journal_lines=t.make_entry(
            "A", t.CUSTOMERS, t.SALES, 5.0, entry_date="2030-01-01"
        ),
    )
    assert (
        cli.main(["query", "gold_gross_margin", data_dir, "--years", "2030-2030"]) == 0
    )
    assert "FY2030" in capsys.readouterr().out
    assert (
        cli.main(["query", "receivables_aging", data_dir, "--as-of", "2030-02-01"]) == 0
    )
    assert "DOC-0-A" in capsys.readouterr().out
    assert cli.main(["query", "audit_by_side", data_dir, "--years", "2030-2030"]) == 1
    assert "doesn't depend on years" in capsys.readouterr().err


def test_queries_command_lists_each_query_with_one_line_description(capsys):
    assert cli.main(["queries"]) == 0
    listing = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in listing] == list(discover_queries())
    assert all(description.endswith(".") for _, description in listing)


def test_parser_converts_options_to_expected_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["run", "in", "out", "--years", "2020-2022", "--restart"]
    ).years == FiscalYears(2020, 2022)
    assert (
        parse(["stream-ledger", "in", "out", "--pace", "5 minutes"]).pace.every
        == "5 minutes"
    )
    assert parse(["--conf", "a=b=c", "audit", "in"]).conf == [("a", "b=c")]
