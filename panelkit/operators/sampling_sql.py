"""Reference SQL (DuckDB) for the key-hash split and sample in ``sampling``."""

from panelkit.operators.dedup_sql import over_keyed


def _u(prefix: str) -> str:
    text = f"{prefix}'42|' || location || '|' || strftime(date, '%Y-%m-%d')"
    return f"CAST(('0x' || substr(md5({text}), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0"


TRAIN_TEST_SPLIT = over_keyed(
    f"SELECT location, date, {_u('')} AS u, CASE WHEN {_u('')} < 0.7 THEN 'train' ELSE 'test' END AS split FROM keyed"
)

SAMPLE_ROWS = over_keyed(
    f"SELECT location, date, u FROM (SELECT location, date, {_u(chr(39) + 'sample|' + chr(39) + ' || ')} AS u FROM keyed) WHERE u < 0.1"
)
