"""Test selecting documents by key."""

from collections import Counter

from pyspark.sql.functions import length

from eventimpact.llm.documents import select_keyed_texts, select_documents_by_key
from eventimpact.scratch import materialize
from tests.llm.corpus import documents


def test_select_by_key_shuffles_each_input_once(spark):
    docs = documents(spark, [(1, "ab"), (1, "ab"), (1, "c"), (None, "def"), (2, None)])
    selected_keys = materialize(select_keyed_texts(docs).filter("text != 'c'"))
    selected_docs = select_documents_by_key(docs, selected_keys, copies=length("text"))
    assert (
        selected_docs._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert Counter(row[:2] for row in selected_docs.collect()) == {
        (1, "ab"): 2,
        (None, "def"): 3,
    }
