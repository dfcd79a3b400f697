"""What a worker is sent, and what it keeps."""

import re
import weakref

import pyarrow.compute as pc
from millrace.llm.batches import map_texts, remembered


class Tables:
    pass


def test_a_worker_keeps_only_the_tables_asked_for_last():
    first = remembered("first", Tables)
    assert remembered("first", Tables) is first
    kept = weakref.ref(first)
    del first
    remembered("second", Tables)
    assert kept() is None


def test_a_carried_text_is_sent_once(table):
    docs = table(["one", None, "three"])
    made = map_texts(docs, {"text": "text", "doc_id": "doc_id"}, "size int",
                     lambda batch: {"size": pc.utf8_length(batch.column("text"))}, carry=True, slice_bytes=4)
    assert sorted(made.select("carried1", "size", "carried0").collect()) == [(0, 3, "one"), (1, None, None), (2, 5, "three")]
    plan = made._jdf.queryExecution().analyzed().toString()
    assert len(re.findall(r"text#\d+ AS sent", plan)) == 1
