"""Schemas for the position tables, the API pages and the schedule data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields``. Each of ``columns`` overrides the field of the same name or is appended."""
    column_types = {field.name: field.dataType for field in base_fields} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# A single GPS report from a bus. Column names match the source feed.
POSITION = _schema(
    id_veiculo=StringType(),  # vehicle ID
    timestamp_posicao=TimestampType(),  # event time of the position
    latitude=DoubleType(),
    longitude=DoubleType(),
    velocidade=DoubleType(),  # speed, km/h
    direcao=DoubleType(),  # heading, degrees clockwise from north
    id_linha=StringType(),  # line ID
    nome_linha=StringType(),  # line name
    data_ingestao=TimestampType(),  # ingestion time; orders the versions of a key
)
POSITION_COLUMNS = tuple(POSITION.names)
POSITION_KEY = ("id_veiculo", "timestamp_posicao")
POSITION_VALUES = (
    "latitude",
    "longitude",
    "velocidade",
    "direcao",
    "id_linha",
    "nome_linha",
)

# Raw input: the timestamp is an unparsed string and may be malformed.
RAW_POSITION = _schema(*POSITION, timestamp_posicao=StringType())
API_RECORD = _schema(
    *(field for field in RAW_POSITION if field.name != "data_ingestao")
)

BRONZE = _schema(
    *_schema(page_id=LongType(), record_index=IntegerType()),
    *RAW_POSITION,
    data_particao=DateType()
)
SILVER = _schema(*POSITION, data_posicao=DateType())

API_PAGE = _schema(
    page_id=LongType(),
    poll_id=LongType(),
    page_offset=LongType(),
    page_limit=IntegerType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)
SAVED_PAGE = _schema(*API_PAGE, fetch_date=DateType())

TIMETABLE = _schema(
    call_id=LongType(),
    trip_id=LongType(),
    call_seq=LongType(),
    id_linha=StringType(),
    id_veiculo=StringType(),
    stop_id=LongType(),
    planned_at=TimestampType(),
)
BUS_STOP = _schema(
    stop_id=LongType(),
    stop_name=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)
LINE_STOP = _schema(id_linha=StringType(), stop_seq=LongType(), stop_id=LongType())
