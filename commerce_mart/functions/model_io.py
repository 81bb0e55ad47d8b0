"""Build LLM requests for review sentiment and parse the responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from commerce_mart.functions.sentiment import verdict

# Prompt template and generation parameters.
PROMPT_TEMPLATE = (
    "Analise este review em português:\n\n"
    '"%s"\n\n'
    "Responda APENAS com JSON (sem markdown):\n"
    '{"sentiment": "positive|negative|neutral", "score": 0.0, "topics": ["tópico1"]}'
)
MAX_TOKENS = 400
TEMPERATURE = 0.1

# JSON path of the reply text, and the regex and schema for the JSON object embedded in it.
REPLY_PATH = "$.content[0].text"
FLAT_OBJECT_PATTERN = r"\{[^{}]*\}"
ANSWER_SCHEMA = "sentiment string, score double, topics array<string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def prompt(message: Column) -> Column:
    return F.format_string(PROMPT_TEMPLATE, message)


def request_body(prompt_text: Column) -> Column:
    """Build the JSON body of a single-turn chat request."""
    user_message = F.struct(F.lit("user").alias("role"), prompt_text.alias("content"))
    return F.to_json(
        F.struct(
            F.lit(MAX_TOKENS).alias("max_tokens"),
            F.lit(TEMPERATURE).alias("temperature"),
            F.array(user_message).alias("messages"),
        )
    )


def parse_response(body: Column) -> Column:
    """Parse a response body into a variant; null if it is not valid JSON.

    JSON allows duplicate keys but a variant does not. For a body with duplicate keys, only the
    first content block's text and the token counts are kept.
    """
    return F.coalesce(
        F.try_parse_json(_validate_single_json_value(body)),
        F.try_parse_json(_extract_required_fields(body)),
    )


def extract_reply_text(response: Column) -> Column:
    """Extract the string at REPLY_PATH from a parsed response; null if missing or not a string."""
    value = F.try_variant_get(response, REPLY_PATH, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def extract_json_object(reply: Column) -> Column:
    """Extract the first flat object from prose or code fences, falling back to the whole reply."""
    return F.coalesce(F.regexp_substr(reply, F.lit(FLAT_OBJECT_PATTERN)), reply)


def parse_answer(text: Column) -> Column:
    """Parse a JSON answer. A missing or wrongly typed field is null without affecting the rest."""
    return F.from_json(
        _validate_single_json_value(text), ANSWER_SCHEMA, _STRICT_JSON_OPTIONS
    )


def extract_verdict(answer: Column) -> Column:
    """Build a verdict struct from the output of `parse_answer`."""
    return verdict(answer["sentiment"], answer["score"], answer["topics"])


def _extract_required_fields(body: Column) -> Column:
    """Return the first content block's text and token counts as JSON; null for an invalid body."""
    usage_schema = "usage struct<input_tokens: bigint, output_tokens: bigint>"
    envelope_schema = "content string, _corrupt_record string"
    envelope = F.from_json(
        _validate_single_json_value(body), envelope_schema, _STRICT_JSON_OPTIONS
    )
    first_block = F.from_json(
        F.get_json_object(envelope["content"], "$[0]"), "text variant"
    )
    # Check the path on the original body, as the steps above also parse JSON-encoded strings.
    content = F.when(
        F.get_json_object(body, REPLY_PATH).isNotNull(), F.array(first_block)
    )
    required_fields = F.struct(
        content.alias("content"),
        F.from_json(body, usage_schema)["usage"].alias("usage"),
    )
    return F.when(
        envelope.isNotNull() & envelope["_corrupt_record"].isNull(),
        F.to_json(required_fields),
    )


def _validate_single_json_value(text: Column) -> Column:
    """Return the text if it is exactly one JSON value, otherwise null.

    Spark's parsers stop after the first value and ignore trailing content. Wrapping the text in an
    array forces them to parse all of it.
    """
    return F.when(
        F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, text
    )
