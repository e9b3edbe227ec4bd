"""Tests that index loading is independent of JSON layout and chunking. Bad inputs are synthetic."""

import gzip
import json
import random

import pytest

from cartcast.errors import InputError
from cartcast.sources import json_parts
from cartcast.sources.index_files import read_index
from tests.builders import collect_by_key, collect_rows

RNG = random.Random(1)
ITEMS_BY_USER = {user: RNG.sample(range(10**6), user % 7) for user in range(-3, 400)}
USER_RECORDS = [
    {"item_ids": items, "user_id": user} for user, items in ITEMS_BY_USER.items()
]
ADVERSARIAL_VALUES = [
    '], "user_recent_items": [',
    "\\",
    '\\"]',
    "é]}{[,",
    {"]": [[], ["]"]]},
]


def index(users, **overrides):
    fields = {
        "artifact_version": 1,
        "no]tes": 5 * ADVERSARIAL_VALUES,
        "user_recent_items": users,
    }
    return (
        fields
        | {"popular_items": list(range(300)), "min_candidate_pool_size": 7}
        | overrides
    )


@pytest.fixture(autouse=True)
def tiny_blocks(monkeypatch, configure):
    monkeypatch.setattr(json_parts, "BLOCK_BYTES", 90)
    configure("spark.sql.files.maxPartitionBytes", 9_001)


@pytest.mark.parametrize(
    "name, users, layout",
    [
        (
            "indented.json",
            [{"item_ids": [5], "user_id": 9, "x": ADVERSARIAL_VALUES}, *USER_RECORDS],
            {"indent": 2},
        ),
        ("one line.json.gz", ITEMS_BY_USER, {"separators": (",", ":")}),
    ],
    ids=["records", "object"],
)
def test_large_document_loads_completely(
    spark, tmp_path, as_on_a_cluster, name, users, layout
):
    content = json.dumps(index(users), ensure_ascii=False, **layout).encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith("gz") else content
    )
    loaded = read_index(spark, str(tmp_path))
    assert collect_by_key(loaded.recent, "user_id", "recent_items") == ITEMS_BY_USER
    assert loaded.popular == list(range(300))
    assert (loaded.settings.min_pool_size, loaded.settings.pool_multiplier) == (7, 10)


def test_parts_are_small_objects_that_merge_into_original_documents(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_parts, "BLOCK_BYTES", 1)
    documents = [
        {"a": USER_RECORDS[:50], "b": 1, "c": {"d": ADVERSARIAL_VALUES, "e": [1]}},
        {},
        {"f": 3 * ADVERSARIAL_VALUES},
    ]
    for name, indent in ("first", None), ("second", 1):
        texts = (json.dumps(document, indent=indent) for document in documents)
        (tmp_path / name).write_text(" " + "\n".join(texts))
    merged_docs = {}
    parts_df = json_parts.read_json_parts(spark, str(tmp_path))
    for doc_id, _, is_continuation, text in sorted(collect_rows(parts_df)):
        assert len(text) < 300
        fields = json.loads(text)
        doc = merged_docs.setdefault(doc_id, {})
        fields.pop("", None)
        for name, value in fields.items():
            if is_continuation:
                value = (
                    doc[name] | value if isinstance(value, dict) else doc[name] + value
                )
            doc[name] = value
    assert list(merged_docs.values()) == 2 * documents


def test_duplicate_field_uses_last_value(spark, tmp_path):
    duplicate_field = f', "user_recent_items": {json.dumps(USER_RECORDS[:40])}}}'
    (tmp_path / "index").write_text(
        json.dumps(index(USER_RECORDS))[:-1] + duplicate_field
    )
    loaded = collect_by_key(
        read_index(spark, str(tmp_path)).recent, "user_id", "recent_items"
    )
    assert loaded == dict(list(ITEMS_BY_USER.items())[:40])


@pytest.mark.parametrize(
    "old, new, reason",
    [
        ('"user_id": 200}', '"user_id": 200', "bad_json"),
        ('"user_id": 200}', '"user_id": 2.5}', "bad_json"),
        ('"user_id": 399}', '"user_id": 399},', "bad_json"),
        ('"artifact_version": 1', '"artifact_version": 2', "bad_version"),
    ],
)
def test_error_in_any_part_rejects_entire_document(
    spark, tmp_path, monkeypatch, old, new, reason
):
    monkeypatch.setattr(json_parts, "BLOCK_BYTES", 1)
    (tmp_path / "index").write_text(
        json.dumps(index(USER_RECORDS[190:])).replace(old, new)
    )
    with pytest.raises(InputError, match=f"refused: {reason}"):
        read_index(spark, str(tmp_path))


@pytest.mark.parametrize(
    "text, reason",
    [("", "do not make up"), (" \n", "do not make up"), ("no JSON", "bad_json")],
)
def test_rejects_file_without_json_object(spark, tmp_path, text, reason):
    (tmp_path / "index").write_text(text)
    with pytest.raises(InputError, match=reason):
        read_index(spark, str(tmp_path))
