from __future__ import annotations

import re
from collections import defaultdict

from tidemill.llm.quality import judge_quality, text_figures

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    starts = defaultdict(list)
    for i in range(len(words) - 7):
        starts[tuple(words[i : i + 8])].append(i)
    covered = {j for places in starts.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def check(docs, texts):
    rows = judge_quality(docs).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted((repr(r.doc_id), *(r[c] for c in columns)) for r in rows) == sorted((repr(i), *expected(t)) for i, t in texts)
    assert not any(r.kept and r.base_failed for r in rows)


def test_figures_against_plain_counts(spark, odd_documents, odd_texts, sf0001, table_texts):
    check(odd_documents, [r[:2] for r in odd_texts])
    check(spark.read.parquet(f"{sf0001}/documents.parquet"), table_texts)


def test_repeated_windows_that_overlap(spark):
    texts = [(1, "a " * 30), (2, "a b c d e f g h i a b c d e f g h i"), (3, "1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8 y 2 3 4 5 6 7 8 y")]
    check(spark.createDataFrame(texts, "doc_id long, text string"), texts)


def test_clean_texts_of_many_languages_stay(spark):
    """Made-up sentences."""
    texts = {
        "ru": "Вчера вечером мы долго гуляли по старому городу и говорили о том, что он почти не изменился за последние десять лет, "
              "хотя на площади открыли новый рынок.",
        "ar": "ذهبنا أمس إلى السوق القديم في وسط المدينة ثم جلسنا قرب النهر وتحدثنا عن الرحلة الطويلة التي بدأت في الربيع الماضي مع "
              "أصدقاء من القرية",
        "pl": "Wczoraj wieczorem długo spacerowaliśmy po starym mieście i rozmawialiśmy o tym, że rynek prawie się nie zmienił, choć "
              "na placu stoi nowa hala targowa.",
        "noise": " ".join(f"qx{i}zk" for i in range(40)),
    }
    rows = judge_quality(spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], "doc_id long, text string")).collect()
    assert {lang: r.kept for lang, r in zip(texts, sorted(rows, key=lambda r: r.doc_id))} == {
        "ru": True, "ar": True, "pl": True, "noise": False,
    }


def test_no_shuffle_or_python(odd_documents):
    plan = text_figures(odd_documents)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan and "Python" not in plan


def test_empty_table(no_documents):
    assert judge_quality(no_documents).collect() == []
