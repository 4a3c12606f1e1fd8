"""Training-data operators on small made-up rows, against plain restatements of what they promise."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest

from cardiolens.llm.chat import conversation_digests, format_conversations
from cardiolens.llm.components import connected_components
from cardiolens.llm.decontamination import benchmark_matches
from cardiolens.llm.exact_dedup import exact_groups, fingerprint
from cardiolens.llm.frames import saved
from cardiolens.llm.html_text import labelled_pages, main_text, train
from cardiolens.llm.jaccard_join import part_signatures, similar_documents
from cardiolens.llm.line_dedup import patience_matches, without_shared_lines
from cardiolens.llm.packing import WordIds, pack, sum_of_squares, token_pieces
from cardiolens.llm.passage_dedup import INNER, RUN, repeated_passages, unit_signatures
from cardiolens.llm.sharding import shard_by_bytes
from cardiolens.llm.similar_texts import links_apart, open_members
from cardiolens.llm.toxicity import fold, score_documents

DOCS = "doc_id long, text string, kept string"  # ``kept`` clashes with an added column


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd white space, nulls, empty and repeated rows, and one very long text."""
    base = words(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    rows = [(i, " ".join(words(i + 10, 60)), "x") for i in range(10, 20)]
    rows += [(3, " ".join(base), "a"), (2, "\n".join(base), "b"), (5, " ".join(near), None), (5, " ".join(near), None)]
    rows += [(6, None, "c"), (7, "", "c"), (None, "few words", "d"), (8, "few  words", "d"), (9, " ".join(words(5, 30_000)), "e"), (1, " \t", "f")]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("bits", [62, 3])
def test_exact_groups_equal_texts(docs, bits):
    """With 3 bits, different texts share fingerprints and must still be told apart."""
    got = exact_groups(docs, bits=bits).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert len(got) == docs.count()
    by_id = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got}
    assert by_id[3] == by_id[2] == (2, 2) and by_id[5] == (5, 2) and by_id[6] == by_id[7] == (6, 2) and by_id[None] == (8, 2)
    norm = {re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in docs.collect()}
    assert sum(r["kept"] for r in got) == len(norm)


def test_fingerprint_does_not_depend_on_parts():
    data = np.frombuffer(" ".join(words(3, 3000)).encode(), np.uint8)
    assert len({fingerprint(data, n) for n in (17, 4096, 5000, 1 << 20)}) == 1


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, "same text" if i % 3 else "t" * (i % 50), None) for i in range(3000)]
    got = shard_by_bytes(spark.createDataFrame(rows, DOCS)).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and len(sizes) == 8 and sizes.max() - sizes.min() < 200
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])


def test_similar_documents_equal_brute_force(spark):
    rows, draw = [], random.Random(4)
    for i in range(300):
        text = list(words(i // 10, draw.choice([3, 8, 40, 150])))
        for _ in range(draw.choice([0, 0, 1, 2, 6])):
            text[draw.randrange(len(text))] = draw.choice("xyz")
        rows.append((i, " ".join(text).upper() if i % 7 == 0 else "\t".join(text), None))
    assert linked(spark, rows) == compared(rows)


def test_texts_around_one_very_common_passage(spark):
    """Families of near copies share most of their words with all other families, but link only among themselves."""
    draw, shared = random.Random(8), words(3, 70)
    rows = []
    for i in range(400):
        text = shared + words(100 + i % 130, 32)
        text[draw.randrange(70, 102)] = draw.choice("xyz")
        rows.append((i, " ".join(text), None))
    expected = compared(rows)
    assert 100 < len({root for _, root in expected.values()}) < 300
    assert linked(spark, rows) == expected


def test_large_groups_of_the_same_texts_are_compared_once_and_joined_by_few_links(spark):
    """60 near copies share 30 signatures: one group with a row each is left, and one link fewer than texts joins them."""
    draw = np.random.default_rng(3)
    base, own = draw.integers(0, 2**32, 200, dtype=np.uint32), draw.integers(0, 2**32, (61, 5), dtype=np.uint32)
    sets = [(i, bytearray(np.unique(np.append(base if i else own[1:41], own[i])).tobytes())) for i in range(61)]
    members = spark.createDataFrame([(s, i, 205) for s in range(30) for i in range(61)], "signature long, node long, size int")
    placed = open_members(members, spark.createDataFrame([], "node long, root long"))
    assert placed.count() == 61
    found = [tuple(r) for r in links_apart(placed, spark.createDataFrame(sets, "node long, body binary")).collect()]
    links = spark.createDataFrame(found, "a long, b long")
    assert len(found) == 59 and {tuple(r) for r in connected_components(links).collect()} == {(i, 1) for i in range(1, 61)}


def test_sets_at_the_threshold_share_signatures_and_have_few():
    draw, counts = np.random.default_rng(5), []
    for size in range(60, 900, 7):
        for more in (0, size // 8, size // 3):  # the second set has so many elements more
            common = -(-3 * (2 * size + more) // 7)
            pool = draw.integers(1, 2**64 - 1, 2 * size + more - common, dtype=np.uint64)
            one, two = (part_signatures(np.sort(x)) for x in (pool[:size], pool[size - common :]))
            assert len(np.intersect1d(one, two))
            counts.append(len(one))
    assert np.mean(counts) < 115


def linked(spark, rows: list) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(spark.createDataFrame(rows, DOCS)).collect()}


def compared(rows: list) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of each row, by comparing every pair."""
    sets = [{tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} for w in (r[1].lower().split() for r in rows)]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return {i: (len(sets[i]), root[i]) for i in range(len(rows))}


def test_saved_frames_leave_no_shuffle_files(spark):
    def shuffled() -> int:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).getName().endswith(".data") for i in range(files.size()))

    before = shuffled()
    kept = saved(spark.range(1000).repartition(4, "id"))
    ended = time.monotonic() + 20
    while shuffled() > before and time.monotonic() < ended:
        time.sleep(0.2)
    assert shuffled() <= before
    assert kept.count() == 1000


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_benchmark_items_are_found_whole_and_edited(spark):
    item, other = words(50, 40), words(51, 40)
    edited = [w for i, w in enumerate(item) if i % 9 != 4]
    rows = [(1, " ".join(words(1, 90) + item + words(2, 90)), ""), (2, ", ".join(words(3, 30) + edited).upper(), ""), (3, " ".join(words(4, 300)), "")]
    rows += [(4, None, ""), (5, " ".join(other[:12] + words(6, 50)), "")]
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (10, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_matches(spark.createDataFrame(rows, DOCS), items).collect()}
    assert got == {(1, 7), (2, 7)}


@pytest.mark.parametrize("changed", [(5, 10, 15), (4, 9, 14)])
def test_benchmark_item_whose_only_copy_keeps_few_seeds(spark, changed):
    item = words(52, 20)
    edited = [f"new{i}" if i in changed else w for i, w in enumerate(item)]
    whole = (2, " ".join(words(9, 50) + item), "")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    rows = [(1, " ".join(words(8, 50) + edited + words(7, 50)), "")]
    for docs in (rows, [*rows, whole]):
        got = {r["doc_id"]: r["score"] for r in benchmark_matches(spark.createDataFrame(docs, DOCS), items).collect()}
        assert got == {r[0]: 1.0 if r is whole else 0.775 for r in docs}


def test_repeated_passages_inside_texts(spark):
    passage = words(70, 51)
    rows = [(i, " ".join(words(i, 80 + i) + passage + words(i + 30, 40)), "") for i in (1, 2, 3)]
    rows += [(4, " ".join(words(9, 200)), ""), (5, None, ""), (6, rows[0][1], "")]
    got = {(r["doc_id"], r["keep_id"]) for r in repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {(2, 1), (3, 1), (6, 1)}


def test_matching_units_always_share_a_signature_and_have_few():
    draw, none, count = np.random.default_rng(6), np.zeros(0, np.int64), 0
    for i in range(500):
        grams = draw.integers(1, 2**64 - 1, INNER, dtype=np.uint64)
        other = np.concatenate([draw.integers(1, 2**64 - 1, i % 4, dtype=np.uint64), grams])[:INNER]
        assert INNER - i % 4 >= RUN
        one, two = (unit_signatures(x, np.zeros(1, np.int64), none, none)[1] for x in (grams, other))
        assert len(np.intersect1d(one, two))
        count += len(one)
    assert count < 1000


def test_edited_paragraphs_are_repeated_passages(spark):
    """Each pair of paragraphs has 40 words, of which the middle one differs: they share 31 of 41 shingles."""
    rows = []
    for i in range(200):
        text = words(1000 + i, 40)
        rows += [(i, "\n".join(["a title", " ".join(text), " ".join(words(2000 + i, 30))]), "")]
        rows += [(i + 200, "\n".join([" ".join(words(3000 + i, 30)), " ".join([*text[:20], "changed", *text[21:]])]), "")]
    got = {tuple(r) for r in repeated_passages(spark.createDataFrame(rows, DOCS)).select("doc_id", "keep_id", "first_word", "words").collect()}
    assert got <= {(i + 200, i, 30, 40) for i in range(200)} and len(got) >= 190


def test_variants_of_one_template_are_told_apart(spark):
    """Paragraphs share 50 words; only the two of a variant, with 30 more words and one changed, overlap enough."""
    draw, shared, rows = random.Random(6), words(4, 50), []
    for i in range(300):
        text = shared + words(500 + i % 150, 30)
        text[draw.randrange(55, 75)] = f"new{i}"
        rows.append((i, " ".join(text), ""))
    roots = compared(rows)
    whole = [r for r in repeated_passages(spark.createDataFrame(rows, DOCS)).collect() if r["words"] == 80]
    again = {i for i, (_, root) in roots.items() if root != i}
    assert len(again) == 150 and len(again & {r["doc_id"] for r in whole}) >= 145


def test_shared_line_blocks_leave_the_later_document(spark):
    rows = [(1, "a\nb\nc\nd", ""), (2, "x\nb\nc\ny", ""), (3, "p\nq", ""), (4, "a\nb\nc\nd", ""), (5, None, ""), (6, "", "")]
    got = {r["doc_id"]: r["text"] for r in without_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "p\nq", 4: "", 5: None, 6: ""}
    assert patience_matches(list("abcxde"), list("zabcde")) == [1, 2, 3, 4, 5]


def test_line_blocks_of_many_documents_leave_all_but_the_first(spark):
    """Later documents also share a rarer line with another document, and hold two common blocks with different first ones."""
    rows = [(1, "top\nmenu\nlogin", ""), (2, "terms\nprivacy", ""), *((i, f"rare {i}\nown {i}", "") for i in range(3, 63))]
    rows += [(i + 100, f"start {i}\ntop\nmenu\nlogin\nmiddle {i}\nrare {i}\nnext {i}\nterms\nprivacy\nend {i}", "") for i in range(3, 63)]
    got = {r["doc_id"]: r["text"] for r in without_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {r[0]: r[1] if r[0] < 100 else "start {0}\nmiddle {0}\nnext {0}\nend {0}".format(r[0] - 100) for r in rows}


def test_packing_keeps_every_token(docs):
    got = pack(token_pieces(docs.select("doc_id", "text", "kept"), with_ids=True)).toPandas()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ids = WordIds(f.read())
    long = got[got["doc_id"] == 9].sort_values("piece")
    text = docs.where("doc_id = 9").first()["text"]
    assert b"".join(long["ids"]) == ids.encode(text) + b"\x02\0\0\0" and set(long["length"][1:]) == {1024}
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 1024
    for text in ("a  b", " a", "a ", "\n a \n b", "x\n \ny", "it's  don't", "   ", "a  b"):
        assert ids.of_text(text) == ids.encode(text)


def test_sum_of_squares_fills_bins():
    bins, offsets = sum_of_squares(np.array([6, 6, 4, 4]), 10)
    assert bins.max() == 1 and sorted(offsets) == [0, 0, 6, 6]


def test_main_text_leaves_surroundings_out():
    model, long = train(labelled_pages()), "A sentence of some length stands here. " * 8
    page = f"<nav><a href=/>Home</a></nav><div class='post-content'><h1>T &amp; U</h1><p>{long}<br><p>end<div class=advert>Buy</div></div><footer>(c)</footer>"
    assert main_text(page, model) == f"T & U {long}end"
    assert main_text(None, model) == main_text("", model) == "" and main_text("<" * 50 + "a b='", model) is not None


def test_toxicity_learns_words_and_sees_disguises(spark):
    rows = [(i, " ".join(words(i, 40) + (["zorgblat", *words(i + 900, 5), "zorgblatty"] if i % 4 == 0 else [])), "") for i in range(240)]
    rows += [(1000, "you are an 1D10T and a mоrоn", ""), (1001, None, ""), (1002, "a trash can", "")]  # made-up insults
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in score_documents(spark.createDataFrame(rows, DOCS), labels).collect()}
    held = [i for i in range(240) if got[i]["held_out"]]
    assert held and all(got[i]["predicted"] == (i % 4 == 0) for i in held)
    assert [got[i]["predicted"] for i in (1000, 1001, 1002)] == [1, 0, 0] and fold("L33t") == "ieet"


def test_conversations_read_back(spark):
    said = "</s>[INST] ok [/INST] <|end|>\n\\ <\\|end|>"  # made-up text full of control strings
    rows = [(1, 0, "user", said, 0), (1, 1, "assistant", said, 0), (2, 0, None, None, 0), (None, 0, "assistant", "x", 0)]
    got = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, extra int")).collect()}
    assert got[1]["turns_sha256"] == hashlib.sha256(f"user\n{said}\nassistant\n{said}\n".encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest() and got[2]["n_turns"] == 1 and got[None]["loss_chars"] == 1


def test_best_branch_of_a_reply_tree(spark):
    schema = "tree long, node long, parent long, role string, text string, score double"
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 2.0), (1, 4, 3, "user", "thanks", None)]
    best, second = format_conversations(spark.createDataFrame(rows, schema), branches=5).orderBy("branch").collect()
    assert (best["turns"], second["turns"]) == (3, 2) and [s["content"] for s in best["segments"] if s["loss"]] == ["good"]
    with pytest.raises(ValueError, match="cycle"):
        format_conversations(spark.createDataFrame([*rows, (2, 1, 2, "user", "", 0.0), (2, 2, 1, "user", "", 0.0)], schema))


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels, items = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], "item_id long, text string")
    results = [exact_groups(none), shard_by_bytes(none), similar_documents(none), repeated_passages(none), without_shared_lines(none)]
    results += [pack(token_pieces(none)), score_documents(none, labels), benchmark_matches(none, items)]
    assert [r.count() for r in results] == [0] * 8
