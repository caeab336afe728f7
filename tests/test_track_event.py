"""The typed track event row, record copies, and what presets pass to their writers."""

from broker_rows import records_frame
from shredkit.operators.messages import prepare
from shredkit.operators.normalized import events
from shredkit.plans import loads
from shredkit.plans.presets import PRESETS, kafka_source_options
from shredkit.sources.catalog import ColumnSpec

EVENT = "/packageNotification/packageBatchCard/events/event/"
# a made-up notification with two events
DOC = """<packageNotification><packageBatchCard><events>
<event><id>E1</id><fakeEvent>true</fakeEvent><creationTimestamp>2026-05-04T10:00:00+02:00</creationTimestamp>
  <messageHeader><sender>own</sender><triggeringMessage><sender>other</sender></triggeringMessage></messageHeader>
  <additionalStatusCode type="PALS_STATUS" value="P1"/><additionalStatusCode type="X" value="no"/>
  <additionalInformation><note>free &amp; text</note></additionalInformation>
  <packageInformation><measure><weight value="1.5"/></measure></packageInformation></event>
<event><id>E2</id><packageInformation><measure><weight value="1,5"/></measure></packageInformation></event>
</events></packageBatchCard></packageNotification>"""


def _spec(ordinal, name, sql_type, path=None, kind="path", lookup=None):
    return ColumnSpec("T", "xpath", ordinal, name, sql_type, kind, path and EVENT + path, "" if lookup else None,
                      lookup and EVENT + lookup, False)


SPECS = [
    _spec(1, "EVENT_ID", "varchar(255)", "id"), _spec(2, "FAKE_EVENT_FLAG", "int", "fakeEvent"),
    _spec(3, "CREATION_TIMESTAMP", "datetime2(7)", "creationTimestamp"),
    _spec(4, "MESSAGE_SENDER", "varchar(255)", "messageHeader/triggeringMessage/sender"),
    _spec(5, "PALS_STATUS", "varchar(255)", kind="constant", lookup="additionalStatusCode[@type='PALS_STATUS']/@value"),
    _spec(6, "ADDITIONAL_INFORMATION", "varchar(max)", "additionalInformation"),
    _spec(7, "ACTUAL_WEIGHT", "float", "packageInformation/measure/weight/@value"), _spec(8, "CNT_ID", "bigint", kind="unfilled"),
]


def test_a_record_delivered_twice_gives_its_events_once_without_moving_payloads(spark):
    once = records_frame(spark, [DOC, DOC])
    found = events(prepare(once.union(once)))
    assert found.count() == 4
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [topic" in plan and "first(value" not in plan and "first(doc" not in plan


class _Writer:
    """Stands in for a frame and its writer, and keeps what it is told."""

    def __init__(self):
        self.said = {}
        self.write = self

    def repartition(self, n):
        self.said["writers"] = n
        return self

    def format(self, name):
        self.said["format"] = name
        return self

    def mode(self, name):
        self.said["mode"] = name
        return self

    def options(self, **options):
        self.said |= options
        return self

    def save(self):
        self.said["saved"] = True


def test_presets_write_to_the_database_they_are_given():
    database = {"url": "jdbc:example:none", "user": "u", "password": "made-up", "format": "bulk-connector"}
    rows, bulk = _Writer(), _Writer()
    loads.table_writer(PRESETS["reduced_event"], "T1", "", database)(rows, 0)
    loads.table_writer(PRESETS["bulk_four"], "T2", "", database)(bulk, 0)
    assert rows.said["format"] == "jdbc" and rows.said["dbtable"] == "T1" and "tableLock" not in rows.said
    assert "writers" not in rows.said and rows.said["mode"] == "append" and rows.said["saved"]
    assert bulk.said["format"] == "bulk-connector" and bulk.said["tableLock"] == "true" and bulk.said["writers"] == 1


def test_presets_read_from_their_start_with_their_cap_and_tasks():
    options = kafka_source_options(PRESETS["backfill"], "host:1", ["a", "b"])
    assert options["subscribe"] == "a,b" and options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "5000" and options["minPartitions"] == "25"
