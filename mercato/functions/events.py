"""Parser for landed device-event files (one JSON object per file).

The body is parsed once into a VARIANT, so every field keeps its JSON type and
acceptance can be decided without a Python UDF:

- the body must be one JSON object;
- ``event_id``: a JSON integer, or a string of digits only, fitting 64 bits;
- ``event_timestamp``: a string ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``
  naming a real time;
- ``device_id``, ``event_type``, ``event_details``: strings.

A missing key or JSON null gives NULL and is always acceptable. Other keys are
ignored; values are kept exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_FIELDS = ("device_id", "event_type", "event_details")
EVENT_COLUMNS = ("event_id", "device_id", "event_type", "event_timestamp", "event_details")
# Rejection reasons, in the order they are tested.
REASONS = ("malformed", "bad_event_id", "bad_timestamp", "bad_field")

_DIGITS = r"\A[0-9]+\z"
_EVENT_TIME = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"


def _field_type(v: Column, name: str) -> Column:
    """JSON type of a top-level field: NULL if missing, 'VOID' if JSON null."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _given(t: Column) -> Column:
    return t.isNotNull() & (t != F.lit("VOID"))


def parse_event_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the five typed fields (NULL where unreadable) and ``reject_reason``.

    ``reject_reason`` is NULL for a file the ingest job accepts, else the first
    reason that applies.
    """
    # The parser stops after the first value. As the first element of an array, before its
    # own digest, the body must be a single value with nothing after it.
    parsed = df.withColumn("_all", F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(',"'), F.md5(F.col(body)), F.lit('"]'))))
    alone = (F.try_variant_get("_all", "$[1]", "string").eqNullSafe(F.md5(F.col(body)))
             & F.variant_get("_all", "$[2]", "variant").isNull())
    staged = parsed.withColumn("_v", F.when(alone, F.variant_get("_all", "$[0]", "variant"))).withColumns({
        "_is_object": F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT<"), F.lit(False)),
        "_t_event_id": _field_type(F.col("_v"), "event_id"),
        "_t_event_timestamp": _field_type(F.col("_v"), "event_timestamp"),
        **{f"_t_{n}": _field_type(F.col("_v"), n) for n in TEXT_FIELDS},
    })
    vv = F.col("_v")
    id_type, ts_type = F.col("_t_event_id"), F.col("_t_event_timestamp")
    id_text = F.variant_get(vv, "$.event_id", "string")
    event_id = (F.when(id_type == F.lit("BIGINT"), F.variant_get(vv, "$.event_id", "bigint"))
                .when((id_type == F.lit("STRING")) & id_text.rlike(_DIGITS), id_text.try_cast("bigint")))
    ts_text = F.variant_get(vv, "$.event_timestamp", "string")
    event_ts = F.when((ts_type == F.lit("STRING")) & ts_text.rlike(_EVENT_TIME),
                      ts_text.try_cast("timestamp_ntz"))
    texts = {n: F.when(F.col(f"_t_{n}") == F.lit("STRING"), F.variant_get(vv, f"$.{n}", "string"))
             for n in TEXT_FIELDS}
    typed = staged.withColumns({
        "event_id": F.when(F.col("_is_object"), event_id),
        "device_id": F.when(F.col("_is_object"), texts["device_id"]),
        "event_type": F.when(F.col("_is_object"), texts["event_type"]),
        "event_timestamp": F.when(F.col("_is_object"), event_ts),
        "event_details": F.when(F.col("_is_object"), texts["event_details"]),
    })
    bad_id = _given(id_type) & F.col("event_id").isNull()
    bad_ts = _given(ts_type) & F.col("event_timestamp").isNull()
    bad_text = None
    for n in TEXT_FIELDS:
        t = F.col(f"_t_{n}")
        cond = _given(t) & (t != F.lit("STRING"))
        bad_text = cond if bad_text is None else (bad_text | cond)
    reason = (F.when(~F.col("_is_object"), F.lit("malformed"))
              .when(bad_id, F.lit("bad_event_id"))
              .when(bad_ts, F.lit("bad_timestamp"))
              .when(bad_text, F.lit("bad_field")))
    out = typed.withColumn("reject_reason", reason)
    carried = [c for c in df.columns if c not in EVENT_COLUMNS and c != "reject_reason"]
    # The fields pass through a one-row generator: a later filter on them cannot be
    # pushed beneath it, so the optimizer never inlines the JSON parse into the filter
    # and the body is parsed exactly once per file.
    fields = F.struct(*[F.col(c) for c in EVENT_COLUMNS], F.col("reject_reason"))
    return out.select(*carried, F.inline(F.array(fields)))


def accepted_events(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events of the files the ingest job accepts (columns ``keep`` + the five)."""
    parsed = parse_event_fields(files)
    return parsed.filter(F.col("reject_reason").isNull()).select(*keep, *EVENT_COLUMNS)
