"""Text operators against the tokenizer libraries and brute-force versions, on small made-up rows."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers
import xxhash

from dinerlytics.llm import byte_bpe, credentials, line_dedup, packing, simhash, token_counts
from dinerlytics.llm.components import smallest_linked
from dinerlytics.llm.words import read_vocabulary
from dinerlytics.operators.links import connected_components

SCHEMA = "doc_id long, text string, lang string, n_tokens string, doc string"
ODD = [None, "", " ", "a  b\n\n c\t", "Don't stop, it's 12345!", "é Å ﬁ 中文 😀\x00\x1c x", "<|endoftext|> <s>", "▁▁ x ▁", "ab" * 700, " " * 90, "same words again and again", "same words again and again"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a null and a repeated id, and further columns whose names clash with those of results."""
    rows = [(n, text, None, "x", "y") for n, text in enumerate(ODD)] + [(None, "no id here", "en", None, None), (1, "", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_token_counts_equal_the_library(docs, empty):
    model = read_vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = by_id(token_counts.count_tokens(docs, model, limit=100))
    for n, text in enumerate(ODD):
        count = len(library.encode(text or ""))
        assert (got[n]["n_tokens"], got[n]["n_bytes"], got[n]["over_limit"]) == (count, len((text or "").encode()), count > 100)
    assert token_counts.count_tokens(empty, model).count() == 0


def test_byte_encoding_equals_the_library_and_round_trips(docs, empty):
    file = read_vocabulary("byte_bpe_50k.tiktoken")
    ranks = {token: int(np.frombuffer(ids, "<u4")[0]) for token, (ids, _) in byte_bpe.ByteEncoder(file).known.items()}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = by_id(docs.select("doc_id", byte_bpe.encode_bytes(docs.text, file).alias("ids"), byte_bpe.round_trip_digest(docs.text, file).alias("digest")))
    for n, text in enumerate(ODD):
        assert got[n]["ids"] == library.encode_ordinary(text or "")
        assert got[n]["digest"]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert empty.select(byte_bpe.encode_bytes(empty.text, file)).count() == 0


def test_long_words_equal_the_library():
    file = read_vocabulary("byte_bpe_50k.tiktoken")
    encoder, rng = byte_bpe.ByteEncoder(file), np.random.default_rng(2)
    ranks = {token: int(np.frombuffer(ids, "<u4")[0]) for token, (ids, _) in encoder.known.items()}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = lambda letters, n: "".join(rng.choice(list(letters), n))
    # Runs of one letter, few and many letters, syllables, signs and characters of three bytes.
    words = ["a" * 3001, "-" * 2500, draw("ab", 3000), draw("the and ing".split(), 1500), draw("-=_*", 2000), draw("中文字的是不了人我在", 900), draw("aaaaaaaat", 4000), "x" * 999 + "yz" * 700]
    ids, decoded = encoder.encode_texts([*words, " ".join(words)])
    for text, found, data in zip([*words, " ".join(words)], ids, decoded):
        assert np.frombuffer(found, "<u4").tolist() == library.encode_ordinary(text) and data == text.encode()


@pytest.mark.parametrize("limits", [{"tokens": 64}, {"tokens": 50, "segments": 2, "loss_tokens": 30}])
def test_packing_keeps_every_token_once_within_the_limits(docs, empty, limits):
    vocabulary = read_vocabulary("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_str(vocabulary.decode())
    pieces = packing.pack_examples(docs.where("doc_id <> 1"), vocabulary, prompt="lang", **limits).collect()
    examples, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["start"], p["offset"])):
        assert len(p["ids"]) == p["length"] and zlib.crc32(np.array(p["ids"], "<u4")) == p["ids_crc32"]
        examples[p["doc_id"]] += p["ids"]
        sequences[p["sequence_id"]].append(p)
    for n, text in enumerate(ODD):
        if n != 1:
            assert examples[n] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for own in sequences.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert sum(p["length"] for p in own) <= limits["tokens"] and len(own) <= limits.get("segments", 128)
        assert sum(p["loss_tokens"] for p in own) <= limits.get("loss_tokens", limits["tokens"])
    assert packing.pack_examples(empty, vocabulary).count() == 0


def kept_lines(texts, min_chars):
    """Brute force: compares every stretch of 1, 2, 4 ... lines with all before it."""
    lines, deleted, length = [text.split("\n") for text in texts], defaultdict(set), 1
    while length <= max(map(len, lines)):
        seen = set()
        for n, own in enumerate(lines):
            for at in range(len(own) - length + 1):
                stretch = tuple(own[at : at + length])
                if stretch in seen and len("".join("".join(stretch).split())) >= min_chars:
                    deleted[n].update(range(at, at + length))
                seen.add(stretch)
        length *= 2
    return ["\n".join(line for at, line in enumerate(own) if at not in deleted[n]) for n, own in enumerate(lines)]


def test_line_dedup_equals_brute_force(spark, docs, empty):
    rng = np.random.default_rng(3)
    texts = ["\n".join(rng.choice(["a", "b", "", "long enough line", "cc"], rng.integers(1, 12))) for _ in range(60)]
    given = spark.createDataFrame([(n, text, len(text)) for n, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = by_id(line_dedup.remove_repeated_lines(given, min_chars=6))
    want = kept_lines(texts, 6)
    assert [got[n]["text"] for n in range(60)] == want and [got[n]["n_chars"] for n in range(60)] == [len(text) for text in want]
    odd = line_dedup.remove_repeated_lines(docs)
    assert odd.count() == len(ODD) + 2 and by_id(odd)[11]["text"] == "" and by_id(odd)[10]["text"] == ODD[10]
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_blank_and_indented_lines_go_only_with_a_longer_run(spark):
    bracket, blank = " " * 12 + "}", "\u00a0\t" + " " * 12
    texts = [f"one\n{bracket}\n{blank}", f"two\n{bracket}\nx\n{blank}", f"a long enough line\n{bracket}", f"three\na long enough line\n{bracket}"]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(line_dedup.remove_repeated_lines(given))
    assert [got[n]["text"] for n in range(4)] == [*texts[:3], "three"]


def test_near_duplicates_equal_brute_force(spark, docs, empty):
    rng = np.random.default_rng(4)
    words = np.array([f"w{n}" for n in range(300)])
    base = [rng.choice(words, 150) for _ in range(8)]
    texts = [" ".join(np.where(rng.random(150) < 0.01, "Changed", base[n % 8])) for n in range(80)] + [None, " ", "one two"]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(simhash.near_duplicates(given))
    codes = []
    for text in texts:
        own = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(own[k : k + 4]), 42) for k in range(max(1, len(own) - 3))] if own else []
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert [got[n]["code"] % 2**64 for n in range(len(texts))] == codes
    i, j = zip(*[(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 4])
    assert [got[n]["component_id"] for n in range(len(texts))] == smallest_linked(np.array(i), np.array(j), len(texts)).tolist()
    assert simhash.near_duplicates(docs).where("doc_id = 11").first()["component_id"] == 10
    assert simhash.drop_near_duplicates(docs).where("doc_id IS NULL").count() == 1
    assert simhash.near_duplicates(empty).count() == 0


def test_codes_at_the_radius_link_and_beyond_it_do_not():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 2**63, 300, dtype=np.uint64)
    for n, bits in enumerate([0, 1, 3, 4, 5, 6]):
        codes[n + 100] = codes[n] ^ np.uint64(sum(1 << int(b) for b in rng.permutation(64)[:bits]))
    a, b = simhash.close_pairs(codes, 4)
    assert sorted(zip(a.tolist(), b.tolist())) == [(n, n + 100) for n in range(4)]


def test_blocks_without_close_codes_are_left_early(monkeypatch):
    codes = np.array([0, 2**64 - 1, 0xFFFFFFFF, 0x5555555555555555], np.uint64)
    found, near_codes = [], simhash.near_codes
    monkeypatch.setattr(simhash, "near_codes", lambda planes, *rest: found.append(near_codes(planes[:48], *rest)))
    assert len(simhash.close_pairs(codes, 4)[0]) == 0 and found == [None]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(1, 40)] + [(50, 50), (60, None), (71, 70)], "a long, b long")
    got = {row["id"]: row["component_id"] for row in connected_components(links).collect()}
    assert got == {**{n: 1 for n in range(1, 41)}, 70: 70, 71: 70}


def test_secrets(spark, docs, empty):
    # Credentials made up for the test.
    random = "Ab3" + "dEf4" * 9
    texts = ['é password = "hunter22" token:short', "AKIA" + "Q" * 16 + " and " + "0af" * 8, f"user=bob1 at https://db.test/x {random}", f"{random} alone", "https://only.test", "user=bob1" + " ." * 300 + random]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {n: [(credentials.PARTS[s["kind"]].kind, texts[n][s["start"] : s["end"]]) for s in row["spans"]] for n, row in by_id(credentials.secret_spans(given)).items()}
    assert found == {
        0: [("assign", 'password = "hunter22')], 1: [("access", texts[1][:20]), ("hex", "0af" * 8)],
        2: [("account", "user=bob1"), ("endpoint", "https://db.test/x"), ("key", random)], 3: [], 4: [], 5: [],
    }
    masked = by_id(credentials.redact_secrets(given))
    assert masked[0]["text"] == 'é [SECRET]" token:short' and masked[3]["text"] == texts[3]
    assert not re.search("bob1|db.test", masked[2]["text"])
    assert credentials.redact_secrets(docs).count() == len(ODD) + 2 and credentials.secret_spans(empty).count() == 0


def found_secrets(spark, texts):
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = by_id(credentials.secret_spans(given))
    return [[(credentials.PARTS[s["kind"]].kind, text[s["start"] : s["end"]]) for s in rows[n]["spans"]] for n, text in enumerate(texts)]


def test_secrets_reach_across_the_gap_between_parts(spark):
    # Credentials made up for the test.
    key, signed = "Ab3+" * 400, "https://db.test/?" + "x." * 400
    gap = lambda n: " " + "." * (n - 2) + " "
    assert found_secrets(spark, [f"{key} user=bob1", f"{key} https://db.test", f"{signed} {key}", f"user=bob1{gap(300)}{key}", f"{key}{gap(300)}user=bob1", f"{key}{gap(301)}user=bob1"]) == [
        [("key", key), ("account", "user=bob1")], [("key", key), ("endpoint", "https://db.test")], [("endpoint", signed), ("key", key)],
        [("account", "user=bob1"), ("key", key)], [("key", key), ("account", "user=bob1")], [],
    ]


def test_links_are_no_secrets_of_their_own(spark):
    # Credentials made up for the test.
    link, key = "https://en.wikipedia.org/wiki/2010_FIFA_World_Cup_qualification", "Ab3dEf4" * 6
    path = link[link.index("org/") :]
    texts = [link, f"{link} and {link}", f"client_id={key}", f"{link} {key}", f"user=bob1 {link}", "https://db.test/?password=hunter22"]
    assert found_secrets(spark, texts) == [
        [], [], [], [("endpoint", link), ("key", key)], [("account", "user=bob1"), ("key", path)],
        [("endpoint", texts[5]), ("assign", "password=hunter22")],
    ]
