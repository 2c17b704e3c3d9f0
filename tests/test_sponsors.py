import pytest
from pyspark.sql.functions import col, when, xxhash64

from eventimpact.dataset import Dataset
from eventimpact.errors import MissingTableError
from eventimpact.plans.queries import full_reload
from eventimpact.sources.queries import scan_sponsors
from eventimpact.sponsors import edits, queries
from eventimpact.sponsors.names import resolve_lines
from eventimpact.store import Store
from tests.builders import (
    day,
    write_source_tables,
    make_source_df,
    make_sponsor_row,
    make_example_tables,
)
from tests.support import assert_same_table, to_sorted_rows, run_reference_sql


def make_sponsor_edit(edit_id, effective_date, kind, symbol="T"):
    fields = {
        "edit_id": edit_id,
        "effective_date": day(effective_date),
        "edit_kind": kind,
    }
    return make_sponsor_row("Red", symbol, **fields)


def test_contiguous_active_periods_are_merged(spark):
    edit_log = [
        make_sponsor_edit(1, "2026-01-01", "upsert"),
        make_sponsor_edit(2, "2026-02-01", "delete"),
        make_sponsor_edit(3, "2026-02-01", "upsert"),
        make_sponsor_edit(9, "2026-03-01", "delete"),
        make_sponsor_edit(4, "2026-04-01", "delete"),
        make_sponsor_edit(5, "2027-01-01", "upsert"),
        make_sponsor_edit(6, "2026-01-01", "delete", "NEVER"),
    ]
    periods_df = edits.build_active_periods(
        make_source_df(spark, "sponsors", [make_sponsor_row("Red", "T")] * 2),
        make_source_df(spark, "sponsor_edits", edit_log * 2),
    )
    assert to_sorted_rows(periods_df) == [
        ("Red", "T", edits.DEFAULT_VALID_FROM, day("2026-03-01")),
        ("Red", "T", day("2027-01-01"), None),
    ]


def test_sponsor_merge_is_readable_by_jobs_and_idempotent(
    spark, hostile_dir, store_dir
):
    merged_df = queries.merge_sponsor_edits(spark, hostile_dir, store_dir=store_dir)
    data = Dataset(spark, hostile_dir, store_dir, edited_sponsors=True)
    stored_df = data.sponsors
    edits_df = data.sponsor_edits
    assert_same_table(stored_df.select(merged_df.columns), merged_df)
    assert stored_df.select("line_no").dropna().distinct().count() == merged_df.count()
    assert_same_table(
        edits.apply_edits(stored_df, edits_df, data.as_of).select(merged_df.columns),
        merged_df,
    )
    rejected_df = Store(spark, store_dir).read(edits.REJECTED_EDITS)
    assert (
        0
        < rejected_df.count()
        == edits_df.count() - edits.validate_edits(edits_df).accepted.count()
    )


def test_full_reload_uses_merged_sponsors_only_when_enabled(spark, tmp_path, store_dir):
    delete_edits = [make_sponsor_edit(1, "2026-01-01", "delete", "AAA")]
    data_dir = write_source_tables(
        tmp_path / "feeds", **make_example_tables(), sponsor_edits=delete_edits
    )
    with pytest.raises(MissingTableError):
        full_reload(spark, data_dir, store_dir=store_dir, edited_sponsors=True)
    assert (
        queries.merge_sponsor_edits(spark, data_dir, store_dir=store_dir).count() == 7
    )
    assert scan_sponsors(spark, data_dir, store_dir=store_dir).count() == 8
    assert full_reload(spark, data_dir, store_dir=store_dir).count() == 7
    assert (
        full_reload(spark, data_dir, store_dir=store_dir, edited_sponsors=True).count()
        == 5
    )


def test_point_in_time_variation_matches_full_reload_without_edits(
    spark, hostile_tables, tmp_path
):
    data_dir = write_source_tables(tmp_path, **{**hostile_tables, "sponsor_edits": []})
    actual_df = queries.point_in_time_variation(spark, data_dir)
    assert_same_table(actual_df, run_reference_sql("full_reload", data_dir))


def test_lines_are_resolved_by_highest_priority_match(spark, as_on_a_cluster):
    # Fictional companies, deliberately misspelled.
    sponsors = [
        make_sponsor_row("Red", "VEL.X", sponsor="Velmora Fuels, Inc.")
        for _ in range(10)
    ]
    sponsors[0].update(ticker="VEL", exchange="X")
    sponsors += [
        make_sponsor_row("Red", f"T{v}", sponsor=f"Tarv{v}n Bank") for v in "AO"
    ]
    sponsors += [make_sponsor_row("Red", "QX", sponsor="QX Co")]
    sponsors += [make_sponsor_row("Red", "L", sponsor="ab" * 1500)]
    cases = [
        ({"yfinance_ticker": " vel.x"}, "VEL.X", "symbol"),
        (
            {"ticker": "vel", "exchange": "X", "sponsor": "Tarvan Bank"},
            "VEL.X",
            "listing",
        ),
        ({"ticker": "VEL", "exchange": "Y"}, None, "unmatched"),
        ({"sponsor": " VÉLMORA FUELS (Zip / Zap)\n(was Other)"}, "VEL.X", "name"),
        ({"sponsor": 'Velmora Fuels S.A. "Zip", est. 1924'}, "VEL.X", "name"),
        ({"sponsor": "Velmra Fuels"}, "VEL.X", "similar_name"),
        ({"sponsor": "Vlemora Fuels & Co"}, "VEL.X", "similar_name"),
        ({"sponsor": "Velmora Fuelz"}, "VEL.X", "similar_name"),
        ({"sponsor": "ab" * 1500 + "c"}, "L", "similar_name"),
        (
            {"ticker": "new", "exchange": "X", "sponsor": "Velmara Fuels"},
            "NEW.X",
            "code",
        ),
        ({"sponsor": "Tarvun Bank"}, None, "unmatched"),
        ({"sponsor": "Velmora Bank"}, None, "unmatched"),
        ({"sponsor": "QY Co"}, None, "unmatched"),
        ({"sponsor": ""}, None, "unmatched"),
    ]
    unresolved = [{**make_sponsor_row("Blue", None), **fields} for fields, *_ in cases]
    resolved_df = resolve_lines(
        make_source_df(spark, "sponsors", sponsors + unresolved),
        make_source_df(spark, "sponsor_edits", []),
    )
    actual = resolved_df.filter("constructor = 'Blue'").orderBy("line_id").collect()
    assert [(row.proposed_symbol, row.matched_by) for row in actual] == [
        case[1:] for case in cases
    ]
    assert actual[5].company == "Velmora Fuels, Inc."


def test_leads_are_resolved_by_any_part_of_their_name(spark, tmp_path):
    # Fictional companies and brands, deliberately misspelled.
    names = {
        "V": "Velmora Fuels (Zipline / Zapcharge)",
        "T": "Tarvan Bank (Zipline / Coinly)",
    }
    sponsors = [
        make_sponsor_row("Red", s, sponsor=name)
        for s, name in {**names, "O": "Orbo Inc"}.items()
    ]
    cases = {
        "Zapcharge": ("V", "brand"),
        "Zapcharge (Velmora Fuels)": ("V", "name"),
        "Zipline (Tarvan\u00a0Bnak)": ("T", "similar_name"),
        "VELMORA": ("V", "brand"),
        "Zapchrage": ("V", "similar_brand"),
        "Orbbo": ("O", "similar_name"),
        "Zipline": (None, "unmatched"),
        "Joint Alliance (Zapcharge / Coinly)": (None, "unmatched"),
        "Joint Alliance (Zapcharge / Coinlyy)": (None, "unmatched"),
        "Stranger Tools (Coinli)": (None, "unmatched"),
        "TBA": (None, "unmatched"),
        None: (None, "unmatched"),
    }
    leads = [{"lead_id": n, "sponsor": name} for n, name in enumerate(cases)]
    data_dir = write_source_tables(tmp_path, sponsors=sponsors, sponsor_leads=leads)
    actual_df = queries.sponsor_lead_resolution(spark, data_dir)
    assert {
        r.sponsor: (r.proposed_symbol, r.matched_by) for r in actual_df.collect()
    } == cases


def test_masked_symbols_are_recovered_from_names_alone(spark, data_root):
    data = Dataset(spark, str(data_root / "sf0.1"))
    is_masked = xxhash64("line_no") % 10 == 0
    masked_cols = {
        name: when(~is_masked, col(name)) for name in ("yfinance_ticker", "ticker")
    }
    masked_df = data.sponsors.withColumns(masked_cols)
    symbols_df = data.sponsors.filter(is_masked).selectExpr(
        "line_no", "upper(trim(yfinance_ticker))"
    )
    ground_truth = dict(symbols_df.collect())
    resolved = resolve_lines(masked_df, data.sponsor_edits).collect()
    known_symbols = {
        row.proposed_symbol for row in resolved if row.matched_by == "symbol"
    }
    predictions = [
        (row.proposed_symbol, ground_truth[row.line_id])
        for row in resolved
        if row.origin == "list" and ground_truth.get(row.line_id)
    ]
    n_correct = sum(predicted == expected for predicted, expected in predictions)
    assert n_correct >= 0.99 * sum(
        predicted is not None for predicted, _ in predictions
    )
    assert (
        n_correct
        >= 0.95 * sum(expected in known_symbols for _, expected in predictions)
        > 100
    )
