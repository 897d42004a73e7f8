import pytest
from pyspark.sql import functions as F

from songledger.plans import registrations as R
from tests.oracle import assert_matches_sql

CASES = [
    (R.duplicate_isrc_report, R.DUPLICATE_ISRC_REPORT_SQL),
    (R.fill_missing_labels, R.FILL_MISSING_LABELS_SQL),
    (R.lookup_isrc_registry, R.LOOKUP_ISRC_REGISTRY_SQL),
    (R.normalize_isrc, R.NORMALIZE_ISRC_SQL),
    (R.clean_song_code, R.CLEAN_SONG_CODE_SQL),
    (R.nest_slots, R.NEST_SLOTS_SQL),
    (R.row_ordinal, R.ROW_ORDINAL_SQL),
    (R.writer_shares, R.WRITER_SHARES_SQL),
    (R.publisher_shares, R.PUBLISHER_SHARES_SQL),
    (R.share_totals, R.SHARE_TOTALS_SQL),
    (R.residual_publisher, R.RESIDUAL_PUBLISHER_SQL),
    (R.party_summaries, R.PARTY_SUMMARIES_SQL),
    (R.row_warnings, R.ROW_WARNINGS_SQL),
    (R.slot_warnings, R.SLOT_WARNINGS_SQL),
    (R.registration_duplicate_flags, R.REGISTRATION_DUPLICATE_FLAGS_SQL),
    (R.isrc_in_registry, R.ISRC_IN_REGISTRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_job_matches_result_sql(spark, request, job, sql, folder):
    base = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, base), sql, base)


def test_registration_warnings_order(spark, odd):
    out = R.registration_warnings(spark, odd)
    flags = R.row_warnings(spark, odd)
    assert out.count() == flags.count()
    joined = out.join(flags, "cwr_index")
    bad = joined.where(F.col("no_ip") & ~F.array_contains("warnings", "IP Info Left Blank and no DNI applied"))
    assert bad.count() == 0
    # the blank-IP message, when present, is always first
    first_bad = joined.where(F.col("no_ip") & (F.coalesce(F.get(F.col("warnings"), 0), F.lit("")) != "IP Info Left Blank and no DNI applied"))
    assert first_bad.count() == 0


def test_fold_to_ascii_is_ascii(spark, odd):
    out = R.fold_registrations_to_ascii(spark, odd)
    text = [f.name for f in out.schema.fields if f.dataType.simpleString() == "string"]
    cond = None
    for c in text:
        e = F.coalesce(F.col(c).rlike(r"[^\x00-\x7F]"), F.lit(False))
        cond = e if cond is None else cond | e
    assert out.where(cond).count() == 0
