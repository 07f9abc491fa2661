"""Encoding change batches and acknowledgements as JSON arrays, and decoding them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changerelay.functions import wire as W
from changerelay.schemas import (ACK_ID_KEYS, ACK_STATUS_KEYS, CHANGE_COLUMNS, CHANGE_FIELDS, GUID_COLUMNS,
                                 NIL_UID, WIRE_KEYS, WIRE_NAME)


def dedupe_envelopes(envelopes: DataFrame) -> DataFrame:
    """Rows sharing a batch_id are copies of one delivery; keep one."""
    return envelopes.dropDuplicates(["batch_id"])


def validate_payloads(envelopes: DataFrame) -> DataFrame:
    """Add ``is_valid``: the payload is exactly one JSON object or array."""
    return envelopes.withColumn("is_valid", W.payload_is_valid(F.col("payload")))


def _converter(name: str):
    dtype = dict(CHANGE_FIELDS)[name]
    if name in GUID_COLUMNS:
        return W.to_guid
    if name == "create_date":
        return W.to_datetime
    type_name = dtype.simpleString()
    if type_name == "bigint":
        return W.to_long
    if type_name == "int":
        return W.to_int
    if type_name == "boolean":
        return W.to_bool
    return lambda raw: raw


def _parsed_element(keys: list[str]):
    """Lambda: element text -> struct(is_object, raw), parsing the text once."""
    def parse(element):
        return F.struct(W.element_is_object(element).alias("is_object"),
                        W.element_fields(element, keys).alias("raw"))
    return parse


def _converted(is_object, raw):
    """The raw texts of one change element with their typed values, so that each is converted once."""
    values = [F.when(is_object, _converter(name)(raw[WIRE_NAME[name]])).cast(dict(CHANGE_FIELDS)[name]).alias(name) for name in CHANGE_COLUMNS]
    return F.struct(is_object.alias("is_object"), raw.alias("raw"), F.struct(*values).alias("values"))


def _typed_change(converted, index):
    """Typed struct of one converted change element (``index`` is 0-based)."""
    raw, values = converted["raw"], converted["values"]
    bad = [F.when(raw[WIRE_NAME[name]].isNotNull() & values[name].isNull(), F.lit(name)) for name in CHANGE_COLUMNS]
    bad_field = F.when(~converted["is_object"], F.lit("element")).otherwise(F.coalesce(*bad))
    return F.struct((index + 1).cast("int").alias("pos"), *[values[name].alias(name) for name in CHANGE_COLUMNS], bad_field.alias("bad_field"))


def decoded_changes(payload) -> "F.Column":
    """array<struct<pos, 15 change columns, bad_field>> of a valid payload.

    ``bad_field`` names the first column whose present value failed to convert
    (its value is then NULL), ``'element'`` for a non-object element, else NULL.
    Keys match case-sensitively; missing keys and JSON null give NULL; extra
    keys are ignored.  Each element is parsed once; the conversions run on the
    parsed struct in a second pass.
    """
    parsed = F.transform(W.payload_elements(payload), _parsed_element(WIRE_KEYS))
    return F.transform(F.transform(parsed, lambda x: _converted(x["is_object"], x["raw"])), _typed_change)


def with_decoded_changes(envelopes: DataFrame) -> DataFrame:
    """Envelopes with ``is_valid`` and, for valid ones, the decoded ``items`` array (no shuffle).

    Arrays of objects are validated and decoded in one parse; other payloads are validated and decoded by element.
    """
    payload, objects = F.col("payload"), F.col("_objects")
    read = (envelopes.withColumn("_marked", W.marked_objects(payload, WIRE_KEYS))
            .withColumn("_objects", W.whole_objects(F.col("_marked"), WIRE_KEYS)).drop("_marked"))
    # A conditional, since both sides of an "or" may be evaluated for every row.
    checked = read.withColumn("is_valid", F.when(objects.isNotNull(), F.lit(True)).otherwise(W.payload_is_valid(payload)))
    items = (F.when(objects.isNotNull(), F.transform(F.transform(objects, lambda x: _converted(x.isNotNull(), x)), _typed_change))
             .when(F.col("is_valid"), decoded_changes(payload)))
    return checked.withColumn("items", items).drop("_objects")


def shred(rows: DataFrame, keep: list[str], items, marker: str = "pos") -> DataFrame:
    """One row per element of the array ``items``, keeping the columns ``keep``.

    The elements are generated with ``inline_outer`` and the rows without
    elements are dropped by a filter on the generated ``marker`` column.  A
    plain ``inline`` would make the optimizer add a size filter below the
    generator, and push it further down through the projection that decodes
    the payload, so every payload would be parsed twice.  A filter on a
    generated column stays above the generator: each payload is parsed once.
    """
    return rows.select(*keep, F.inline_outer(items)).where(F.col(marker).isNotNull())


def keep_where(rows: DataFrame, condition) -> DataFrame:
    """Rows of ``rows`` where ``condition`` holds, tested once per row.

    A plain filter on a column computed from the payload is pushed below the
    projection that computes it, so the payload is parsed again inside the
    filter.  Here the test yields a one-element array that a generator turns
    into a marker column; a filter on that generated column stays in place.
    """
    marker = F.when(condition, F.array(F.lit(True)))
    return rows.select("*", F.explode_outer(marker).alias("_keep")).where(F.col("_keep")).drop("_keep")


def decode_changes(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Shred valid change batches into typed rows: ``batch_id``, ``pos``, 15 columns, ``bad_field``.

    Invalid payloads yield no rows.
    """
    keep = ["batch_id"] + [c for c in (keep or []) if c != "batch_id"]
    return shred(with_decoded_changes(envelopes), keep, F.col("items"))


def _typed_ack(parsed, index):
    is_object = parsed["is_object"]
    # The two spellings differ only in case, so the parsed struct is renamed
    # positionally before its fields are addressed.
    raw = parsed["raw"].cast("struct<id_pascal:string,id_camel:string,status_pascal:string,status_camel:string>")
    raw_id = F.coalesce(raw["id_pascal"], raw["id_camel"])
    raw_status = F.coalesce(raw["status_pascal"], raw["status_camel"])
    bad = (~is_object
           | (raw_id.isNotNull() & W.to_guid(raw_id).isNull())
           | (raw_status.isNotNull() & W.to_guid(raw_status).isNull()))
    return F.struct((index + 1).cast("int").alias("pos"),
                    F.when(is_object, W.to_guid(raw_id)).alias("change_uid"),
                    F.when(is_object, W.to_guid(raw_status)).alias("status_uid"),
                    bad.alias("bad"))


def decode_acks(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Shred handshake requests or replies into (change_uid, status_uid) rows.

    Both key spellings are accepted (PascalCase first, then camelCase).  A batch
    with a non-object element, or with a present id or status that is not a
    GUID, yields no rows; so does an invalid payload.  Nil ids are kept.  The
    whole check is made on each envelope row, without a shuffle.
    """
    keep = ["batch_id"] + [c for c in (keep or []) if c != "batch_id"]
    checked = validate_payloads(envelopes)
    parsed = F.transform(W.payload_elements(F.col("payload")), _parsed_element(list(ACK_ID_KEYS + ACK_STATUS_KEYS)))
    items = F.transform(parsed, _typed_ack)
    with_items = checked.select(*keep, F.when(F.col("is_valid"), items).alias("items"))
    good = F.when(~F.exists("items", lambda x: x["bad"]), F.col("items"))
    return shred(with_items, keep, good).drop("bad")


def encode_changes(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """One JSON array per group, in ``pos`` order, keyed by the wire names.

    NULL GUIDs are written as the nil GUID (the wire fields are not nullable);
    other NULLs as JSON null; CreateDate as ``YYYY-MM-DDTHH:MM:SS.ffffff``.
    """
    fields = []
    for name in CHANGE_COLUMNS:
        if name in GUID_COLUMNS:
            value = F.coalesce(F.col(name), F.lit(NIL_UID))
        elif name == "create_date":
            value = W.format_datetime(F.col(name))
        else:
            value = F.col(name)
        fields.append(value.alias(WIRE_NAME[name]))
    item = F.struct(F.col("pos").alias("pos"), F.struct(*fields).alias("item"))
    ordered = F.transform(F.array_sort(F.collect_list(item)), lambda x: x["item"])
    return rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("int").alias("items"),
        F.to_json(ordered, {"ignoreNullFields": "false"}).alias("payload"))
