"""Contact documents: known answers on four made-up contacts, and odd
documents (quoted, null, missing or fractional phones; malformed JSON)."""

from __future__ import annotations

import collections
import json
import os
import uuid

import pytest

from flowframe.operators.changelog import replay
from flowframe.plans import contacts
from flowframe.sources import index
from tests.helpers import tables


def doc(name, tel, country):
    return json.dumps({"name": name, "tel": tel, "addr": {"country": country, "city": "c"}})


# Made-up contacts: two of the four share a country.
FOUR = [(1, doc("a", 410, "K")), (2, doc("b", 55, "L")), (3, doc("c", 7, "L")), (4, doc("d", 900, "M"))]


def contact_tables(spark, rows):
    return tables(spark, contacts=spark.createDataFrame(rows, "id long, data string"))


def test_tel_increment_keeps_document(spark):
    odd = FOUR + [(5, '{"tel": "77", "name": "q"}'), (6, '{"tel": null}'), (7, '{"name": "x", "tel": 1.5}'),
                  (8, '{"name": "m", "tel": 4'), (9, '{ "vip" : true,  "tel" : 9 ,"addr":{"city":"z"}}')]
    got = {r.id: r.data for r in contacts.contact_tel_increment(spark, contact_tables(spark, odd)).collect()}
    assert [json.loads(got[i])["tel"] for i in range(1, 5)] == [411, 56, 8, 901]
    assert json.loads(got[1])["addr"] == {"country": "K", "city": "c"}
    for i in (5, 6, 7, 8):
        assert got[i] == dict(odd)[i]
    assert got[9] == '{ "vip" : true,  "tel" : 10 ,"addr":{"city":"z"}}'


def test_running_sum_and_changelog(spark):
    t = contact_tables(spark, FOUR)
    run = {r.id: r.running_tel for r in contacts.contact_running_tel_sum(spark, t).collect()}
    assert run == {1: 410, 2: 55, 3: 62, 4: 900}
    log = contacts.contact_changelog_count_max(spark, t)
    rows = sorted((r.country, r.seq, r.op, r.cnt, r.max_tel) for r in log.collect())
    assert rows == [("K", 1, "+I", 1, 410), ("L", 1, "+I", 1, 55), ("L", 2, "-U", 1, 55),
                    ("L", 3, "+U", 2, 55), ("M", 1, "+I", 1, 900)]
    final = {r.country: (r.cnt, r.max_tel) for r in replay(log, ["country"], ["cnt", "max_tel"]).collect()}
    assert final == {"K": (1, 410), "L": (2, 55), "M": (1, 900)}


def test_accumulator_and_top_phones_on_variant(spark):
    variant = FOUR[:3] + [(4, doc("d", 900, "L"))]
    t = contact_tables(spark, variant + [(5, '{"name": "e", "addr": {"country": "L"}}')])
    sums = {r.country: (r.cnt, r.tel_sum) for r in contacts.contact_count_sum(spark, t).collect()}
    assert sums == {"K": (1, 410), "L": (4, 962)}
    top = sorted((r.country, r.rank, r.tel) for r in contacts.contact_top2_tel(spark, t).collect())
    assert top == [("K", 1, 410), ("L", 1, 900), ("L", 2, 55)]


def test_fields_respect_json_kinds(spark):
    rows = [(1, '{"name": 5, "tel": "12", "addr": {"country": " Ald "}}'), (2, "{broken"),
            (3, '{"name": "n", "tel": 7, "addr": null}')]
    got = {r.id: (r.name, r.tel, r.country) for r in contacts.contact_json_fields(spark, contact_tables(spark, rows)).collect()}
    assert got == {1: (None, None, " Ald "), 2: (None, None, None), 3: ("n", 7, None)}


def test_name_split_keeps_empty_pieces(spark):
    t = contact_tables(spark, [(1, '{"name": "iaii"}'), (2, '{"name": null}')])
    got = sorted((r.id, r.pos, r.piece) for r in contacts.contact_name_split(spark, t).collect())
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "")]


def test_routes_may_overlap(spark):
    t = contact_tables(spark, FOUR)
    got = sorted((r.route, r.id) for r in contacts.contact_multi_sink(spark, t, max_id=3, s='"L"').collect())
    assert got == [("first", 1), ("first", 2), ("first", 3), ("second", 2), ("second", 3)]


def test_index_actions(spark):
    t = contact_tables(spark, FOUR + [(5, "{bad")])
    got = {r.doc_id: r.index_name for r in contacts.contact_index_actions(spark, t).collect()}
    assert got == {"1": "k", "2": "l", "3": "l", "4": "m", "5": "unknown"}


@pytest.mark.parametrize("batch_size", [1, 7, 1000])
def test_index_load_sends_again_only_what_was_busy(spark, tmp_path, batch_size):
    # Made-up documents; the made-up index is busy for some and refuses one of a thousand.
    docs = [(i, '{"n": %d}' % i) for i in range(60)]
    t = contact_tables(spark, docs)
    sent = str(tmp_path)

    def sender():
        tries = collections.Counter()

        def send(actions):
            with open(f"{sent}/{os.getpid()}-{uuid.uuid4().hex}", "w") as f:
                f.write("\n".join(a["doc_id"] for a in actions))
            tries.update(a["doc_id"] for a in actions)
            answer = {"7": ("refused", "no"), "8": ("busy", None), "9": ("busy" if tries["9"] < 3 else "done", None)}
            return [answer.get(a["doc_id"], ("done", None)) for a in actions]

        return send

    acts = contacts.index_actions(contacts._contacts(spark, t), "static")
    got = {r.doc_id: (r.status, r.reason) for r in index.load(acts, sender, batch_size, retries=3, backoff_s=0).collect()}
    assert got == {str(i): {7: ("refused", "no"), 8: ("failed", None)}.get(i, ("indexed", None)) for i in range(60)}
    times = collections.Counter(x for name in os.listdir(sent) for x in open(f"{sent}/{name}").read().split())
    assert times == {str(i): {8: 4, 9: 3}.get(i, 1) for i in range(60)}


def test_malformed_documents_are_refused_one_by_one(spark):
    docs = [(1, '{"a": 1}'), (2, "{bad"), (3, None), (4, "[1]"), (5, '{"a": NaN}'), (6, "{} {}"), (7, " {} ")]
    got = {r.doc_id: r.status for r in contacts.contact_index_load(spark, contact_tables(spark, docs)).collect()}
    assert {i for i, status in got.items() if status == "indexed"} == {"1", "7"} and len(got) == 7


def test_bulk_replies_are_read_item_by_item():
    reply = {"errors": True, "items": [{"index": {"status": 201}}, {"index": {"status": 429}}, {"index": {"status": 400, "error": {"reason": "bad"}}}]}
    assert index.item_replies(reply) == [("done", None), ("busy", None), ("refused", "bad")]
