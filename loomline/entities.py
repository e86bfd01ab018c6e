"""The six shop-floor entities as data: landing table, payload keys and output schema.

Each current-state column either comes from a top-level payload key (case-sensitive)
or from the message envelope.  Column order is the table's output order; the
position of the envelope columns differs between entities and is part of the
published schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Envelope columns of every landing table, as the message-bus sink writes them.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("payload", T.StringType()),
        T.StructField("kafka_topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_key", T.StringType()),
        T.StructField("kafka_inserttime", T.TimestampType()),
        T.StructField("_partitiontime", T.TimestampType()),
    ]
)

# Markers for columns that come from the envelope rather than the payload.
INSERTTIME = "kafka_inserttime"
PARTITIONTIME = "_partitiontime"

BIGINT = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TIMESTAMP = T.TimestampType()


@dataclass(frozen=True)
class Field:
    column: str
    dtype: T.DataType
    key: str | None = None  # payload key; None for an envelope column
    envelope: str | None = None  # INSERTTIME or PARTITIONTIME


def _p(column: str, key: str, dtype: T.DataType) -> Field:
    return Field(column, dtype, key=key)


INSERT_FIELD = Field("inserttime_tstamp", TIMESTAMP, envelope=INSERTTIME)
PARTITION_FIELD = Field("partitiontime", TIMESTAMP, envelope=PARTITIONTIME)


@dataclass(frozen=True)
class Entity:
    name: str
    fields: tuple[Field, ...]
    event_key: str | None = None  # payload key holding the event time, if any
    description: str = ""

    @property
    def landing_table(self) -> str:
        return f"landing_{self.name}"

    @property
    def descriptions(self) -> dict[str, str]:
        """What each column holds."""
        envelope = {
            INSERTTIME: "When the bus took the message of this version",
            PARTITIONTIME: "UTC day on which the message landed",
        }
        return {f.column: f"Payload field {f.key}" if f.key else envelope[f.envelope] for f in self.fields}

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    @property
    def payload_fields(self) -> list[Field]:
        return [f for f in self.fields if f.key is not None]

    @property
    def declared_keys(self) -> list[str]:
        return [f.key for f in self.payload_fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.column, f.dtype) for f in self.fields])

    def field(self, column: str) -> Field:
        for f in self.fields:
            if f.column == column:
                return f
        raise KeyError(column)


USERS = Entity(
    "users",
    (
        _p("pk", "pk", BIGINT),
        _p("email_desc", "email", STRING),
        _p("name_", "name", STRING),
        _p("surname", "surname", STRING),
        _p("username", "username", STRING),
        _p("place_pk", "placePk", BIGINT),
        _p("user_id", "userId", BIGINT),
        INSERT_FIELD,
        PARTITION_FIELD,
    ),
    description="Workers: identity, plant and badge number, latest version per worker",
)

USER_LOG = Entity(
    "user_log",
    (
        _p("pk", "pk", BIGINT),
        _p("creationdate_tstamp", "creationDate", TIMESTAMP),
        _p("action_type", "action", STRING),
        _p("user_pk", "userPK", BIGINT),
        _p("postazione_code", "postazione", STRING),
        INSERT_FIELD,
        PARTITION_FIELD,
    ),
    event_key="creationDate",
    description="Workstation actions such as logins and scans",
)

WORK_LOG = Entity(
    "work_log",
    (
        _p("pk", "pk", BIGINT),
        _p("actualtime_qty", "actualTime", DOUBLE),
        _p("codicebarratura_code", "codiceBarratura", STRING),
        _p("codicemacrofase_code", "codiceMacrofase", STRING),
        _p("codicemotivoeconomia_code", "codiceMotivoEconomia", STRING),
        _p("codiceoperazione_code", "codiceOperazione", STRING),
        _p("datamatrix_code", "datamatrix", STRING),
        _p("descrizionebarratura_desc", "descrizioneBarratura", STRING),
        _p("descrizionemacrofase_desc", "descrizioneMacrofase", STRING),
        _p("descrizionemotivoeconomia_desc", "descrizioneMotivoEconomia", STRING),
        _p("descrizioneoperazione_desc", "descrizioneOperazione", STRING),
        _p("enddate_tstamp", "endDate", TIMESTAMP),
        _p("moltiplicatore_num", "moltiplicatore", DOUBLE),
        _p("startdate_tstamp", "startDate", TIMESTAMP),
        _p("status_type", "status", STRING),
        _p("totaltime_qty", "totalTime", DOUBLE),
        _p("userpk_code", "userPk", BIGINT),
        _p("ordercode_code", "orderCode", STRING),
        _p("postazione_code", "postazione", STRING),
        _p("codicereparto_code", "codiceReparto", STRING),
        _p("descrizionereparto_desc", "descrizioneReparto", STRING),
        _p("centrolavorocode_code", "centroLavoroCode", STRING),
        _p("stabilimentocode_code", "stabilimentoCode", STRING),
        _p("repartocode_code", "repartoCode", STRING),
        INSERT_FIELD,
        PARTITION_FIELD,
    ),
    event_key="startDate",
    description="Operations done by workers: times, status, order, department and reason",
)

WORK_LOG_ROW = Entity(
    "work_log_row",
    (
        _p("creationdate_tstamp", "creationdate", TIMESTAMP),
        _p("pk", "pk", BIGINT),
        _p("mezzocapo", "mezzoCapo", STRING),
        _p("codiceciclo_code", "codiceCiclo", STRING),
        _p("conformation_type", "conformation", STRING),
        _p("cuttingorder_code", "cuttingOrder", STRING),
        _p("productcode_code", "productCode", STRING),
        _p("productdescription_desc", "productDescription", STRING),
        _p("progressive_num", "progressive", DOUBLE),
        _p("size_val", "size", STRING),
        _p("tempimedi_qty", "tempiMedi", DOUBLE),
        _p("totaltime_qty", "totalTime", DOUBLE),
        _p("log_lavorazione_pk", "logLavorazionePk", BIGINT),
        INSERT_FIELD,
        _p("status_type", "status", STRING),
        PARTITION_FIELD,
    ),
    event_key="creationdate",
    description="Garments handled in each operation",
)

INTERRUPTIONS = Entity(
    "interruptions",
    (
        _p("pk", "pk", BIGINT),
        _p("enddate_tstamp", "endDate", TIMESTAMP),
        _p("startdate_tstamp", "startDate", TIMESTAMP),
        _p("type_name", "type", STRING),
        _p("lavorazione_pk", "lavorazione", BIGINT),
        _p("userpk_code", "userId", BIGINT),
        INSERT_FIELD,
        PARTITION_FIELD,
    ),
    event_key="startDate",
    description="Breaks and stoppages with type, worker and operation",
)

PAUSE_CALENDAR = Entity(
    "pause_calendar",
    (
        _p("pk", "pk", BIGINT),
        _p("enddate_value", "endDate", STRING),
        _p("startdate_value", "startDate", STRING),
        _p("startvalidity_tstamp", "startValidity", TIMESTAMP),
        _p("endvalidity_tstamp", "endValidity", TIMESTAMP),
        INSERT_FIELD,
        PARTITION_FIELD,
    ),
    description="Scheduled breaks and when they are valid",
)

ENTITIES: dict[str, Entity] = {
    e.name: e for e in (USERS, USER_LOG, WORK_LOG, WORK_LOG_ROW, INTERRUPTIONS, PAUSE_CALENDAR)
}


def entity(name: str) -> Entity:
    return ENTITIES[name]
