"""What each step of the corpus pipeline does to documents planted among ordinary ones."""

from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from fundlake.session import new_run_dir
from fundlake.sources.tables import read_table
from tests.conftest import sf_dir

COPY, QUOTE, MISSING = 10_000_001, 10_000_002, 10_000_003


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """(folder, an ordinary document, a passage of another one); made-up rows copy the first and quote the second."""
    docs, labels = (read_table(spark, sf_dir("0.01"), n) for n in ("documents", "labels"))
    clean = docs.join(labels.where("toxic = 0"), "doc_id", "left_semi").where("size(split(text, ' ')) > 150").orderBy("doc_id").collect()
    original, quoted = clean[0], clean[1]
    passage = " ".join(quoted.text.split()[40:100])
    own = " ".join(f"word{i}" for i in range(80))  # shares no window with any document
    made = [
        (COPY, original.text, original.lang, original.source, original.n_chars),
        (QUOTE, f"{own} {passage}", quoted.lang, quoted.source, len(own) + 1 + len(passage)),
        (MISSING, None, None, None, None),
        (None, f"{own[::-1]}", quoted.lang, quoted.source, len(own)),
    ]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.unionByName(spark.createDataFrame(made, docs.schema.simpleString()[7:-1].replace(":", " "))).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder, original, passage


@pytest.fixture(scope="module")
def steps(spark, planted):
    """The documents before the first step and after each, as lists of rows."""
    docs, work = read_table(spark, planted[0], "documents"), new_run_dir(spark, "steps")
    out = {"input": docs.collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, planted[0]).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
        out[name] = docs.collect()
    return out


def ids(rows):
    return Counter(r.doc_id for r in rows)


def shares_left(spark, folder, kept):
    """Shares of the labelled toxic and of the labelled clean documents that are among ``kept``."""
    labels = read_table(spark, folder, "labels").collect()
    marked = [{r.doc_id for r in labels if r.toxic == n} for n in (1, 0)]
    return [len(m & kept) / len(m) for m in marked]


def test_few_labels_already_take_out_most_toxic_documents(spark, planted, steps):
    toxic, clean = shares_left(spark, planted[0], set(ids(steps["toxicity"])))
    assert toxic < 0.5 and clean > 0.98


def test_more_labels_take_out_nearly_all_toxic_documents(spark):
    folder = sf_dir("0.1")
    kept = corpus_pipeline.drop_toxic(spark, read_table(spark, folder, "documents"), folder).select("doc_id").collect()
    toxic, clean = shares_left(spark, folder, {r.doc_id for r in kept})
    assert toxic < 0.15 and clean > 0.99


def test_one_copy_stays(planted, steps):
    after = ids(steps["near duplicates"])
    texts = [r.text for r in steps["near duplicates"] if r.text == planted[1].text]
    assert len(texts) == 1 and COPY not in after
    assert set(after) <= set(ids(steps["toxicity"]))


def test_quoted_passage_is_cut_once(planted, steps):
    holders = [r.doc_id for r in steps["repeated passages"] if r.text and planted[2] in " ".join(r.text.split())]
    assert len(holders) == 1 and QUOTE not in holders
    rest = next(r for r in steps["repeated passages"] if r.doc_id == QUOTE)
    assert rest.text.split() == [f"word{i}" for i in range(80)] and rest.n_chars == len(rest.text)


def test_every_document_is_mixed_in_once_or_twice(steps):
    before, after = ids(steps["repeated passages"]), ids(steps["source mixture"])
    assert set(before) == set(after) and all(before[i] <= after[i] <= 2 * before[i] for i in before)


def test_sequences_are_full_and_hold_every_document(steps):
    sequences = defaultdict(list)
    for r in steps["packing"]:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
    assert set(ids(steps["packing"])) == set(ids(steps["source mixture"]))


def test_columns_are_those_of_documents(spark, steps):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert steps[name][0].__fields__ == corpus_pipeline.COLUMNS
