"""Normalized tables: one typed row per natural element, keyed by record and position.

Each job parses a usable notification once with a schema derived from the
paths it reads, then explodes the element it is about (event, status code,
partner, ...).  Positions are 1-based in document order, so a child row can
be joined to its parent by (topic, partition, offset, position) without
any shared surrogate key.

Value rules: texts are an element's own text kept exactly, NULL when
missing or empty; attributes are given as they are ('' kept), NULL when
missing; several matches inside the row's element are joined by ','.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredkit.functions.convert import flag_to_int, parse_decimal, parse_int, parse_timestamp_utc
from shredkit.functions.tree import (
    NotificationSchema, attributes, elements, join_texts, join_values, markup_text, texts,
)
from shredkit.operators.messages import RECORD_KEY, once, usable

CARD = "packageBatchCard"
EVENT = "packageBatchCard/events/event"
CARD_PARTNER = "packageBatchCard/partnerInformation"
SERVICE = "packageBatchCard/additionalInformation/services/service"


def parsed(prepared: DataFrame, schema: NotificationSchema, extra: list[str | Column] | None = None) -> DataFrame:
    """Usable records with the parse struct ``n`` and the message key ``CTE_ID``; one row for a record delivered twice.

    Copies are dropped after the parse, so that what is shuffled is what was read, not the payloads.
    """
    cols = [*RECORD_KEY, *(extra or []), F.col("PK").alias("CTE_ID"), schema.parse(F.col("doc")).alias("n")]
    return once(usable(prepared).select(*cols))


def _explode(df: DataFrame, arr: Column, pos_name: str, elem_name: str) -> DataFrame:
    return df.select("*", F.posexplode(arr).alias(pos_name, elem_name)).withColumn(pos_name, F.col(pos_name) + 1)


def _text(schema, base, path, base_path) -> Column:
    return join_texts(texts(schema, base, path, base_path))


def _contact(base: Column, kind: str, by_child: bool, schema: NotificationSchema, base_path: str) -> Column:
    """Value texts of contactOpportunity elements whose type (child or attribute) equals ``kind``."""
    opps = elements(base, "contactOpportunity")
    if by_child:
        chosen = F.filter(opps, lambda o: F.array_contains(F.coalesce(o["type"], F.array()), F.lit(kind)))
    else:
        chosen = F.filter(opps, lambda o: o["@type"] == F.lit(kind))
    vals = F.flatten(F.transform(chosen, lambda o: F.coalesce(o["value"], F.array())))
    return join_texts(vals)


# ---------------------------------------------------------------- events

EVENTS_PATHS = [
    f"{CARD}/id", f"{EVENT}/id", f"{EVENT}/type", f"{EVENT}/creationTimestamp", f"{EVENT}/fakeEvent",
    f"{EVENT}/messageHeader/sender", f"{EVENT}/messageHeader/dataSource/dstId", f"{EVENT}/messageHeader/isTest",
    f"{EVENT}/packageInformation/packageIdentifier/@value",
    f"{EVENT}/packageInformation/measure/weight/@value", f"{EVENT}/packageInformation/measure/weight/@unit",
]


def events(prepared: DataFrame) -> DataFrame:
    s = NotificationSchema(EVENTS_PATHS)
    df = parsed(prepared, s)
    df = _explode(df, elements(F.col("n"), EVENT), "event_pos", "e")
    e = F.col("e")
    return df.select(
        *RECORD_KEY, "CTE_ID", F.col("event_pos").cast("int"),
        _text(s, e, "id", EVENT).alias("EVENT_ID"),
        _text(s, e, "type", EVENT).alias("EVENT_TYPE"),
        parse_timestamp_utc(_text(s, e, "creationTimestamp", EVENT)).alias("CREATION_TIMESTAMP"),
        parse_int(_text(s, F.col("n"), f"{CARD}/id", ""), "bigint").alias("PSLZ_ID"),
        _text(s, e, "messageHeader/sender", EVENT).alias("MESSAGE_SENDER"),
        parse_int(_text(s, e, "messageHeader/dataSource/dstId", EVENT)).alias("DSTID"),
        flag_to_int(_text(s, e, "messageHeader/isTest", EVENT)).alias("MESSAGE_IS_TEST_FLAG"),
        flag_to_int(_text(s, e, "fakeEvent", EVENT)).alias("FAKE_EVENT_FLAG"),
        join_values(attributes(e, "packageInformation/packageIdentifier/@value")).alias("IDENTIFIER_VALUE"),
        parse_decimal(join_values(attributes(e, "packageInformation/measure/weight/@value"))).alias("ACTUAL_WEIGHT"),
        join_values(attributes(e, "packageInformation/measure/weight/@unit")).alias("ACTUAL_WEIGHT_UNIT"),
    )


# ---------------------------------------------------------- status codes

def status_codes(prepared: DataFrame) -> DataFrame:
    s = NotificationSchema([f"{EVENT}/id", f"{EVENT}/additionalStatusCode/@type",
                            f"{EVENT}/additionalStatusCode/@value"])
    df = _explode(parsed(prepared, s), elements(F.col("n"), EVENT), "event_pos", "e")
    df = df.withColumn("EVENT_ID", _text(s, F.col("e"), "id", EVENT))
    df = _explode(df, elements(F.col("e"), "additionalStatusCode"), "code_pos", "c")
    return df.select(
        *RECORD_KEY, "CTE_ID", F.col("event_pos").cast("int"), F.col("code_pos").cast("int"), "EVENT_ID",
        F.col("c")["@type"].alias("ADDITIONAL_STATUS_CODE_TYPE"),
        F.col("c")["@value"].alias("ADDITIONAL_STATUS_CODE_VALUE"),
    )


# Status types pivoted into columns: (type attribute value, output column).
STATUS_PIVOT = [
    ("PALS_STATUS", "PALS_STATUS"),
    ("EVENT_ART_ZINS", "KIND_OF_EVENT_ZINS"),
    ("EVENT_ART_SOLLWEG", "KIND_OF_EVENT_SOLLWEG"),
    ("SOLLWEG_AUSNAHME_CODE", "SOLLWEG_EXCEPTION"),
    ("POST_KENNUNG", "POST_BARCODE"),
    ("PRODUCTION_FLAG", "PRODUCTION_FLAG"),
    ("LESUNG_POSTNUMMER_ANGEFORDERT", "READING_POST_NUMBER_REQUESTED"),
]


def status_code_pivot(prepared: DataFrame) -> DataFrame:
    """One row per event with one column per known status type (keyed lookup, no shuffle)."""
    s = NotificationSchema([f"{EVENT}/id", f"{EVENT}/additionalStatusCode/@type",
                            f"{EVENT}/additionalStatusCode/@value"])
    df = _explode(parsed(prepared, s), elements(F.col("n"), EVENT), "event_pos", "e")
    codes = elements(F.col("e"), "additionalStatusCode")

    def lookup(kind: str) -> Column:
        hits = F.filter(codes, lambda c: (c["@type"] == F.lit(kind)) & c["@value"].isNotNull())
        return join_values(F.transform(hits, lambda c: c["@value"]))

    return df.select(
        *RECORD_KEY, "CTE_ID", F.col("event_pos").cast("int"),
        _text(s, F.col("e"), "id", EVENT).alias("EVENT_ID"),
        *[lookup(kind).alias(name) for kind, name in STATUS_PIVOT],
    )


# ------------------------------------------------------------ card state

# State machine types looked up on the card: (type child text, column prefix).
STATE_MACHINES = [
    ("TYPE_LOGISTIC", "STATE_M_LOGISTIC"),
    ("TYPE_PAN_DATA", "STATE_M_PAN_DATA"),
    ("TYPE_TARGET_PATH", "STATE_M_TGT_PATH"),
]


def state_machine_value(schema: NotificationSchema, card: Column, kind: str, leaf: str) -> Column:
    machines = elements(card, "stateMachine")
    chosen = F.filter(machines, lambda m: F.array_contains(F.coalesce(m["type"], F.array()), F.lit(kind)))
    return join_texts(F.flatten(F.transform(chosen, lambda m: F.coalesce(m[leaf], F.array()))))


def card_state_machines(prepared: DataFrame) -> DataFrame:
    s = NotificationSchema([
        f"{CARD}/id", f"{CARD}/stateMachine/type", f"{CARD}/stateMachine/state",
        f"{CARD}/stateMachine/lastStateChangeTimestamp",
        f"{CARD_PARTNER}/contactOpportunity/@type", f"{CARD_PARTNER}/contactOpportunity/value",
    ])
    df = parsed(prepared, s)
    n = F.col("n")
    cards = elements(n, CARD)
    # Wrap the lists in structs so that lookups run over all cards of the message.
    machines = F.struct(F.flatten(F.transform(cards, lambda c: F.coalesce(c["stateMachine"], F.array())))
                        .alias("stateMachine"))
    partners = F.struct(F.flatten(F.transform(elements(n, CARD_PARTNER),
                                              lambda p: F.coalesce(p["contactOpportunity"], F.array())))
                        .alias("contactOpportunity"))
    cols = [*RECORD_KEY, "CTE_ID", _text(s, n, f"{CARD}/id", "").alias("PSLZ_ID")]
    for kind, prefix in STATE_MACHINES:
        cols.append(state_machine_value(s, machines, kind, "state").alias(f"{prefix}_STATE"))
        cols.append(state_machine_value(s, machines, kind, "lastStateChangeTimestamp").alias(f"{prefix}_LASTCHANGE_TS"))
    cols.append(_contact(partners, "EMAIL_1", False, s, CARD_PARTNER).alias("EMAIL"))
    cols.append(_contact(partners, "SMS_1", False, s, CARD_PARTNER).alias("SMS"))
    return df.select(*cols)


# ---------------------------------------------------------- card partners

def card_partners(prepared: DataFrame) -> DataFrame:
    P = CARD_PARTNER
    s = NotificationSchema([
        f"{P}/role", f"{P}/partner/firstName", f"{P}/partner/name",
        *[f"{P}/location/address/{x}" for x in ("street", "houseNumber", "zip", "city", "countryCode")],
        f"{P}/contactOpportunity/@type", f"{P}/contactOpportunity/value",
        f"{P}/partner/additionalInformation/customerIdentificationStatus",
        f"{P}/location/additionalInformation/addressedDeliveryChannel",
    ])
    df = _explode(parsed(prepared, s), elements(F.col("n"), P), "partner_pos", "p")
    p = F.col("p")
    return df.select(
        *RECORD_KEY, "CTE_ID", F.col("partner_pos").cast("int"),
        _text(s, p, "role", P).alias("PARTNER_ROLE"),
        _text(s, p, "partner/firstName", P).alias("FIRST_NAME"),
        _text(s, p, "partner/name", P).alias("NAME"),
        _text(s, p, "location/address/street", P).alias("STREET"),
        _text(s, p, "location/address/houseNumber", P).alias("HOUSE_NUMBER"),
        _text(s, p, "location/address/zip", P).alias("ZIP"),
        _text(s, p, "location/address/city", P).alias("CITY"),
        _text(s, p, "location/address/countryCode", P).alias("COUNTRY_CODE"),
        _contact(p, "EMAIL_1", False, s, P).alias("EMAIL"),
        _contact(p, "SMS_1", False, s, P).alias("SMS"),
        _text(s, p, "partner/additionalInformation/customerIdentificationStatus", P).alias("CUSTOMER_IDENTIFICATION_STATUS"),
        _text(s, p, "location/additionalInformation/addressedDeliveryChannel", P).alias("ADDRESSED_DELIVERY_CHANNEL"),
    )


def card_routing(prepared: DataFrame) -> DataFrame:
    P = CARD_PARTNER
    s = NotificationSchema([f"{P}/location/routingInformation/type", f"{P}/location/routingInformation/code"])
    df = _explode(parsed(prepared, s), elements(F.col("n"), P), "partner_pos", "p")
    df = _explode(df, elements(F.col("p"), "location/routingInformation"), "routing_pos", "r")
    r = F.col("r")
    base = f"{P}/location/routingInformation"
    return df.select(
        *RECORD_KEY, "CTE_ID", F.col("partner_pos").cast("int"), F.col("routing_pos").cast("int"),
        _text(s, r, "type", base).alias("ROUTING_INFORMATION_TYPE"),
        _text(s, r, "code", base).alias("ROUTING_INFORMATION_CODE"),
    )


def services(prepared: DataFrame) -> DataFrame:
    s = NotificationSchema([f"{SERVICE}/serviceStatus", f"{SERVICE}/sourceDstid", f"{SERVICE}/sourceEventUuid"])
    markup = NotificationSchema([f"{SERVICE}/#raw"])
    df = parsed(prepared, s, extra=[texts(markup, markup.parse(F.col("doc")), SERVICE).alias("markup")])
    df = _explode(df, elements(F.col("n"), SERVICE), "service_pos", "v")
    v = F.col("v")
    # The parse drops white space between child elements, so the own text is the inner markup without them.
    inner = F.regexp_replace(F.element_at("markup", F.col("service_pos")), r"(?s)<!--.*?-->|<\?.*?\?>|<[^<>]*/>", "")
    own = markup_text(F.regexp_replace(inner, r"(?s)<([^\s<>/]+)(?:\s[^<>]*)?>.*?</\1\s*>", ""))
    uuid = _text(s, v, "sourceEventUuid", SERVICE)
    return df.select(
        *RECORD_KEY, "CTE_ID", F.col("service_pos").cast("int"),
        F.nullif(own, F.lit("")).alias("SERVICE_ABBREVIATION"),
        parse_int(_text(s, v, "sourceDstid", SERVICE), "smallint").alias("SERVICE_SOURCE_DSTID"),
        parse_int(uuid, "bigint").alias("SERVICE_SOURCE_ODS_EVENT_ID"),
        uuid.alias("SOURCE_EVENT_UUID"),
        _text(s, v, "serviceStatus", SERVICE).alias("SERVICE_STATUS"),
    )


# ---------------------------------------------------- notification header

def notification_header(prepared: DataFrame) -> DataFrame:
    s = NotificationSchema(["id", "creationTimestamp", "manuallyCreated", "triggeringEvent",
                            "type/name", "type/alreadySent", f"{EVENT}/id"])
    df = parsed(prepared, s)
    n = F.col("n")
    evs = elements(n, EVENT)
    ids = F.transform(evs, lambda e: F.coalesce(join_texts(F.coalesce(e["id"], F.array())), F.lit("")))
    trig = _text(s, n, "triggeringEvent", "")
    pos = F.array_position(ids, trig)
    return df.select(
        *RECORD_KEY, "CTE_ID",
        parse_int(_text(s, n, "id", ""), "bigint").alias("NOTIFICATION_ID"),
        parse_timestamp_utc(_text(s, n, "creationTimestamp", "")).alias("NOTIF_CREATION_TIMESTAMP"),
        flag_to_int(_text(s, n, "manuallyCreated", "")).alias("NOTIF_MANUALLY_CREATED_FLAG"),
        trig.alias("NOTIF_TRIGGERING_EVENT_ID"),
        _text(s, n, "type/name", "").alias("NOTIF_TYPE_NAME"),
        flag_to_int(_text(s, n, "type/alreadySent", "")).alias("NOTIF_ALREADY_SENT_FLAG"),
        F.when(trig.isNotNull() & (pos > 0), pos).cast("int").alias("triggering_event_pos"),
        F.size(evs).cast("int").alias("event_count"),
    )


# --------------------------------------------------------- message header

HEADER = f"{EVENT}/messageHeader"


def message_headers(prepared: DataFrame) -> DataFrame:
    leaves = ["creationTimestamp", "dataSource/device/identifier", "dataSource/dstId", "dataSource/name",
              "identifier/@value", "identifier/@type", "isTest", "messageFormat/type", "messageFormat/version",
              "sender", "recipient", "processingTimestamp/@name", "processingTimestamp/@value"]
    s = NotificationSchema([f"{HEADER}/{x}" for x in leaves])
    raw = NotificationSchema([f"{HEADER}/#raw"])
    base = usable(prepared).select(*RECORD_KEY, F.col("PK").alias("CTE_ID"),
                                   s.parse(F.col("doc")).alias("n"), raw.parse(F.col("doc")).alias("r"))
    pairs = F.arrays_zip(elements(F.col("n"), EVENT).alias("e"), elements(F.col("r"), EVENT).alias("re"))
    df = _explode(base, pairs, "event_pos", "er")
    df = df.select(*RECORD_KEY, "CTE_ID", "event_pos",
                   F.arrays_zip(F.coalesce(F.col("er.e.messageHeader"), F.array()).alias("h"),
                                F.coalesce(F.col("er.re.messageHeader"), F.array()).alias("hr")).alias("hs"))
    df = df.select("*", F.explode("hs").alias("hh"))
    h = F.col("hh.h")
    stamps = elements(h, "processingTimestamp")

    def stamp(i: int, attr: str) -> Column:
        return F.when(F.size(stamps) >= i, F.element_at(stamps, i)[attr])

    return df.select(
        *RECORD_KEY, "CTE_ID", F.col("event_pos").cast("int"),
        F.nullif(markup_text(F.col("hh.hr")), F.lit("")).alias("MSG_HDR"),
        parse_timestamp_utc(_text(s, h, "creationTimestamp", HEADER)).alias("MSG_HDR_CREATION_TS"),
        _text(s, h, "dataSource/device/identifier", HEADER).alias("MSG_HDR_DEVICE_ID"),
        parse_int(_text(s, h, "dataSource/dstId", HEADER)).alias("MSG_HDR_DS_DSTID"),
        _text(s, h, "dataSource/name", HEADER).alias("MSG_HDR_DS_NAME"),
        join_values(attributes(h, "identifier/@value")).alias("MSG_HDR_ID"),
        join_values(attributes(h, "identifier/@type")).alias("MSG_HDR_ID_TYPE"),
        flag_to_int(_text(s, h, "isTest", HEADER)).alias("MSG_HDR_IS_TEST"),
        _text(s, h, "messageFormat/type", HEADER).alias("MSG_HDR_MSG_FORMAT_TYPE"),
        _text(s, h, "messageFormat/version", HEADER).alias("MSG_HDR_MSG_FORMAT_VER"),
        stamp(1, "@name").alias("MSG_HDR_PROCESSINGTS_NAME1"),
        parse_timestamp_utc(stamp(1, "@value")).alias("MSG_HDR_PROCESSING_TS_1"),
        stamp(2, "@name").alias("MSG_HDR_PROCESSINGTS_NAME2"),
        parse_timestamp_utc(stamp(2, "@value")).alias("MSG_HDR_PROCESSING_TS_2"),
        _text(s, h, "sender", HEADER).alias("MSG_HDR_SENDER"),
        _text(s, h, "recipient", HEADER).alias("MSG_HDR_RECIPIENT"),
    )


# ------------------------------------------------------------ identifiers

def identifiers(prepared: DataFrame) -> DataFrame:
    base = f"{EVENT}/packageInformation/packageIdentifier"
    s = NotificationSchema([f"{base}/@type", f"{base}/@value", f"{base}/@status"])
    df = _explode(parsed(prepared, s), elements(F.col("n"), EVENT), "event_pos", "e")
    df = _explode(df, elements(F.col("e"), "packageInformation/packageIdentifier"), "id_pos", "i")
    i = F.col("i")
    return df.select(
        *RECORD_KEY, "CTE_ID", F.col("event_pos").cast("int"), F.col("id_pos").cast("int"),
        i["@type"].alias("IDENTIFIER_TYPE"), i["@value"].alias("IDENTIFIER_VALUE"),
        i["@status"].alias("IDENTIFIER_STATUS"), F.lit(1).alias("MAIN_IDENTIFIER_FLAG"),
    )


# --------------------------------------------------------- event partners

EVENT_PARTNER = f"{EVENT}/packageInformation/partnerInformation"


def event_partners(prepared: DataFrame) -> DataFrame:
    P = EVENT_PARTNER
    s = NotificationSchema([
        f"{P}/role", f"{P}/contactPerson", f"{P}/partner/firstName", f"{P}/partner/name",
        *[f"{P}/location/address/{x}" for x in ("street", "houseNumber", "zip", "city", "countryCode")],
        f"{P}/location/gpsCoordinates/latitude", f"{P}/location/gpsCoordinates/longitude",
        f"{P}/location/productionFacility/number/@value",
        f"{P}/contactOpportunity/type", f"{P}/contactOpportunity/value",
    ])
    df = _explode(parsed(prepared, s), elements(F.col("n"), EVENT), "event_pos", "e")
    df = _explode(df, elements(F.col("e"), "packageInformation/partnerInformation"), "partner_pos", "p")
    p = F.col("p")
    return df.select(
        *RECORD_KEY, "CTE_ID", F.col("event_pos").cast("int"), F.col("partner_pos").cast("int"),
        _text(s, p, "role", P).alias("PARTNER_ROLE"),
        _text(s, p, "contactPerson", P).alias("CONTACT_PERSON"),
        _text(s, p, "partner/firstName", P).alias("FIRST_NAME"),
        _text(s, p, "partner/name", P).alias("NAME"),
        _text(s, p, "location/address/street", P).alias("STREET"),
        _text(s, p, "location/address/houseNumber", P).alias("HOUSE_NUMBER"),
        _text(s, p, "location/address/zip", P).alias("ZIP"),
        _text(s, p, "location/address/city", P).alias("CITY"),
        _text(s, p, "location/address/countryCode", P).alias("COUNTRY_CODE"),
        parse_decimal(_text(s, p, "location/gpsCoordinates/latitude", P)).alias("LATITUDE"),
        parse_decimal(_text(s, p, "location/gpsCoordinates/longitude", P)).alias("LONGITUDE"),
        join_values(attributes(p, "location/productionFacility/number/@value")).alias("FACILITY_NUMBER"),
        _contact(p, "EMAIL_1", True, s, P).alias("EMAIL"),
        _contact(p, "SMS_1", True, s, P).alias("SMS"),
    )


# ---------------------------------------------------------- detail sources

def detail_sources(prepared: DataFrame) -> DataFrame:
    base = f"{HEADER}/triggeringMessage/dataSource/detailSourceInformation"
    s = NotificationSchema([f"{base}/@type", f"{base}/@value"])
    df = _explode(parsed(prepared, s), elements(F.col("n"), EVENT), "event_pos", "e")
    df = _explode(df, elements(F.col("e"), "messageHeader/triggeringMessage/dataSource/detailSourceInformation"),
                  "source_pos", "d")
    d = F.col("d")
    return df.select(
        *RECORD_KEY, "CTE_ID", F.col("event_pos").cast("int"), F.col("source_pos").cast("int"),
        d["@type"].alias("DETAIL_SOURCE_INFORMATION_TYPE"), d["@value"].alias("DETAIL_SOURCE_INFORMATION_VALUE"),
    )


# ------------------------------------------------------------- route nodes

RECEIPT = f"{EVENT}/packageInformation/computedRouteReceipt"


def route_nodes(prepared: DataFrame) -> DataFrame:
    node = "computedRouteParameter/startNode"
    tour = f"{node}/additionalInformation/distributionTarget/tour"
    leaves = [f"{node}/productionLocationCode/codeNumber", f"{node}/additionalInformation/tourName",
              f"{node}/additionalInformation/positionInTour", f"{tour}/cutOff", f"{tour}/duration",
              "startSegment/edgeId", "startSegment/dispositiveDate"]
    s = NotificationSchema([f"{EVENT}/id"] + [f"{RECEIPT}/{x}" for x in leaves])
    df = _explode(parsed(prepared, s), elements(F.col("n"), EVENT), "event_pos", "e")
    df = df.withColumn("EVENT_ID", _text(s, F.col("e"), "id", EVENT))
    df = df.select("*", F.explode(elements(F.col("e"), "packageInformation/computedRouteReceipt")).alias("c"))
    c = F.col("c")
    return df.select(
        *RECORD_KEY, "CTE_ID", F.col("event_pos").cast("int"), "EVENT_ID",
        _text(s, c, f"{node}/productionLocationCode/codeNumber", RECEIPT).alias("PRODUCTION_LOCATION_CODE_NUMBER"),
        _text(s, c, f"{node}/additionalInformation/tourName", RECEIPT).alias("TOUR_AGNR"),
        parse_int(_text(s, c, f"{node}/additionalInformation/positionInTour", RECEIPT)).alias("POSITION_IN_TOUR"),
        _text(s, c, "startSegment/edgeId", RECEIPT).alias("EDGE_ID"),
        _text(s, c, f"{tour}/cutOff", RECEIPT).alias("NODE_CUT_OFF_TIME"),
        parse_int(_text(s, c, f"{tour}/duration", RECEIPT)).alias("TRANSPORTATION_DURATION"),
        parse_timestamp_utc(_text(s, c, "startSegment/dispositiveDate", RECEIPT)).alias("NEXT_NODE_DISPOSITIVE_DTM"),
    )
