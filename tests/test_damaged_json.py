"""Fuzz tests comparing message and index document validation with Python's JSON parser.

All corrupt inputs are synthetic.
"""

import json
import random
import re
from datetime import datetime

from cartcast import schemas
from cartcast.operators.index_documents import parse_documents
from cartcast.operators.messages import FIELDS, REQUIRED_FIELDS, validate_messages
from tests.builders import at, collect_by_key, make_df

JSON_FRAGMENTS = [
    *'{}[]",:\\ \t\n\x00-+.0159eEtTZé',
    "null",
    "true",
    '""',
    "[]",
    "{}",
    "\\u0031",
    "1" * 19,
]


def corrupt_texts(texts, count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        token_pattern = rng.choice([r"(?s).", r'(?s)"[^"]*"|\w+|.'])
        tokens = re.findall(token_pattern, rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(tokens) + 1)
            replacement = rng.choice(
                ["", rng.choice(JSON_FRAGMENTS), rng.choice(tokens)]
            )
            tokens[position : position + rng.randint(0, 1)] = [replacement]
        yield "".join(tokens)


def parse_json_members(text):
    """Return a JSON object's (name, value) pairs, including duplicates, or None for other text."""
    objects = []

    def capture_members(members):
        objects.append(members)
        return dict(members)

    try:
        value = json.loads(text, object_pairs_hook=capture_members)
    except ValueError:
        return None
    return objects[-1] if isinstance(value, dict) else None


def is_integer(value):
    return type(value) is int and -(2**63) <= value < 2**63


def is_iso_time(value):
    pattern = r"\d{4}-\d\d-\d\d([T ](?!24)\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?"
    try:
        return bool(re.fullmatch(pattern, value) and datetime.fromisoformat(value))
    except (TypeError, ValueError):
        return False


def expected_message_error(text):
    if (members := parse_json_members(text)) is None:
        return "bad_json"
    message = dict(members)
    if set(message) - set(FIELDS):
        return "unknown_field"
    if any(message.get(name) is None for name in REQUIRED_FIELDS):
        return "missing_field"
    for name in schemas.PAIR_KEYS:
        if not is_integer(message[name]) or message[name] < 0:
            return f"bad_{name}"
    if message["event_type"] not in schemas.EVENT_TYPES:
        return "bad_event_type"
    return None if is_iso_time(message["event_ts"]) else "bad_event_ts"


def is_id_list(value):
    return isinstance(value, list) and all(map(is_integer, value))


def is_user_record(entry):
    fields = entry if isinstance(entry, dict) else {}
    return is_integer(fields.get("user_id")) and is_id_list(fields.get("item_ids"))


def is_user_listing(users):
    if isinstance(users, dict):
        users = [
            {
                "user_id": re.fullmatch(r" *[+-]?\d+ *", key) and int(key),
                "item_ids": items,
            }
            for key, items in users.items()
        ]
    return isinstance(users, list) and all(map(is_user_record, users))


FIELD_VALIDATORS = {
    "artifact_version": is_integer,
    "min_candidate_pool_size": is_integer,
    "popular_items": is_id_list,
    "user_recent_items": is_user_listing,
}


def expected_document_error(text):
    if (members := parse_json_members(text)) is None:
        return "bad_json"
    to_validate = [
        (name, value)
        for name, value in members
        if name in FIELD_VALIDATORS and value is not None
    ]
    if not all(FIELD_VALIDATORS[name](value) for name, value in to_validate):
        return "bad_json"
    non_null_fields = {
        name: value for name, value in dict(members).items() if value is not None
    }
    if non_null_fields.get("artifact_version") != 1:
        return "bad_version"
    if "user_recent_items" not in non_null_fields:
        return "no_users"
    return None if non_null_fields.get("popular_items") else "no_popular_items"


def find_mismatches(texts, actual_errors, get_expected_error):
    results = (
        (text, actual_errors[i], get_expected_error(text))
        for i, text in enumerate(texts)
    )
    return [result for result in results if result[1] != result[2]]


def test_corrupt_message_errors_match_reference(spark):
    event = dict(zip(FIELDS, [10, 5, "view", "2025-05-06T10:00:00.5-05:30", "web-1"]))
    originals = [json.dumps(event), json.dumps(event, separators=(",", ":"))]
    texts = list(corrupt_texts(originals, 30_000, seed=1))
    rows = [
        (offset, 0, at(0), None, text.encode()) for offset, text in enumerate(texts)
    ]
    errors = collect_by_key(
        validate_messages(make_df(spark, rows, schemas.MESSAGES_SCHEMA)),
        "msg_offset",
        "error",
    )
    assert len(set(errors.values())) == 8
    assert find_mismatches(texts, errors, expected_message_error) == []


def test_corrupt_index_document_errors_match_reference(spark):
    common_fields = {
        "artifact_version": 1,
        "min_candidate_pool_size": 5,
        "popular_items": [9, 4],
    }
    layouts = [{"7": [4, 2]}, [{"user_id": 7, "item_ids": [4, 2]}]]
    originals = [
        json.dumps({**common_fields, "user_recent_items": users}) for users in layouts
    ]
    texts = list(corrupt_texts(originals, 20_000, seed=2))
    documents_df = make_df(
        spark, list(enumerate(texts)), schemas.INDEX_DOCUMENTS_SCHEMA
    )
    errors = collect_by_key(parse_documents(documents_df), "doc_id", "error")
    assert len(set(errors.values())) == 5
    assert find_mismatches(texts, errors, expected_document_error) == []
