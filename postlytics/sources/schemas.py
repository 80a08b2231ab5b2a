"""Input table schemas and schema validation."""

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_STRING = StringType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ENTITIES = _struct(
    hashtags=ArrayType(_STRING),
    media=ArrayType(_STRING),
    symbols=ArrayType(_STRING),
    urls=ArrayType(_STRING),
    user_mentions=ArrayType(_struct(id=_LONG, name=_STRING, screen_name=_STRING)),
)

TWEETS = _struct(
    id=_LONG,
    user_id=_LONG,
    screen_name=_STRING,
    created_at=_LONG,
    text=_STRING,
    display_text_range=ArrayType(_LONG),
    retweet_count=_LONG,
    favorite_count=_LONG,
    favorited=BooleanType(),
    in_reply_to_screen_name=_STRING,
    in_reply_to_status_id=_LONG,
    in_reply_to_status_id_str=_STRING,
    in_reply_to_user_id=_LONG,
    in_reply_to_user_id_str=_STRING,
    quoted_status_id=_LONG,
    quoted_status_id_str=_STRING,
    entities=ENTITIES,
)

TWEET_UPDATES = StructType([*TWEETS.fields, StructField("fetched_at", TimestampType())])

PROFILES = _struct(
    screen_name=_STRING,
    name=_STRING,
    tweet_count=_LONG,
    retweet_count=_LONG,
    public_count=_LONG,
    mention_count=_LONG,
    replies_received=_LONG,
)

RATINGS = _struct(tweet_id=_LONG, rater=_STRING, label=_STRING)

STOPWORDS = _struct(stopword=_STRING)

LEXICON = _struct(word=_STRING, polarity=DecimalType(4, 2), intensity=DecimalType(4, 2))


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise :class:`SchemaError` listing every schema mismatch. Extra columns and fields are allowed."""
    errors = list(_mismatches(actual, expected, path=()))
    if errors:
        raise SchemaError(f"Table '{table}' cannot be analysed: {'; '.join(errors)}.")


def _mismatches(
    actual: DataType, expected: DataType, path: tuple[str, ...]
) -> Iterator[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        for field in expected:
            field_path = (*path, field.name)
            if field.name in actual.names:
                yield from _mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"column '{'.'.join(field_path)}' is missing"
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from _mismatches(actual.elementType, expected.elementType, path)
    elif actual != expected:
        yield f"column '{'.'.join(path)}' holds {actual.simpleString()}, not {expected.simpleString()}"
