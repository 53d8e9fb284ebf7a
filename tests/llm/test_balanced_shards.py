from collections import Counter, defaultdict

import pytest

from orderflow.llm import queries
from orderflow.llm.balanced_shards import assign_shards, grant_moves


def check_slots(rows, shards):
    """Every row once, shards of equal length, slots without gaps; returns the shards by text."""
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.get(s, 0) for s in range(shards)) <= 1 and set(sizes) <= set(range(shards))
    slots = defaultdict(list)
    homes = defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[r["row"].text].add(r.shard)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    return homes


def test_copies_share_a_shard(make_docs):
    texts = [f"copied {i % 60}" for i in range(300)] + [f"single {i}" for i in range(501)]
    rows = assign_shards(make_docs(texts), link="text").collect()
    homes = check_slots(rows, 8)
    assert sorted(r["row"].doc_id for r in rows) == list(range(801))
    assert all(len(own) == 1 for text, own in homes.items())


def test_a_group_larger_than_a_shard_is_split(make_docs):
    rows = assign_shards(make_docs(["hot"] * 400 + [f"pair {i // 2}" for i in range(400)]), link="text").collect()
    homes = check_slots(rows, 8)
    assert len(homes["hot"]) >= 4
    assert sum(len(own) == 1 for own in homes.values()) >= 180


@pytest.mark.parametrize("texts", [[], ["one"], ["a"] * 3, [None, None, "", "x", "x"]])
def test_few_rows(make_docs, texts):
    rows = assign_shards(make_docs(texts), link="text", shards=3).collect()
    assert len(rows) == len(texts)
    if rows:
        check_slots(rows, 3)


def test_odd_rows_are_all_dealt(odd_docs):
    assert assign_shards(odd_docs, link="text", shards=2).count() == odd_docs.count()


def test_moves_fill_room_and_swap():
    assert grant_moves({(0, 1): 5, (1, 0): 7, (0, 0): 9}, [0, 0]) == {(0, 1): 5, (1, 0): 5}
    assert grant_moves({(0, 1): 5}, [-2, 3]) == {(0, 1): 3}
    assert grant_moves({(0, 0): 5}, [1, 1]) == {}


def test_job_columns(spark, make_docs, scratch):
    make_docs(["é", None, "a", "a"]).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in queries.document_shards(spark, scratch).collect()}
    assert [(rows[i].size, rows[i].text_crc32, rows[i].law, rows[i].grown_shard) for i in range(3)] == [
        (3, 235179326, "rows", None), (1, 0, "rows", None), (2, 3904355907, "rows", None)]
    assert rows[0].slot == 0 and len({r.shard for r in rows.values()}) == 4
