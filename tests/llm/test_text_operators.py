"""Record framing, budget fitting, Golay keys, matching, alignment and training without Spark."""

from __future__ import annotations

import io
import random
import re

import numpy as np
import pytest

from rollcall.llm import chat, decontamination, licenses, mixing, simhash, token_records, toxicity


def test_records_round_trip_and_damage_is_noticed():
    records = [(5, [1, 2, 3]), (None, []), (-7, [65535])]
    frames = [token_records.frame(i, np.array(ids, "<u2").tobytes(), False) + b"\n" for i, ids in records]
    shard, at = b"".join(frames), 0
    for (doc_id, ids), frame in zip(records, frames):
        found, got, after = token_records.unframe(shard, at)
        assert (found, got.tolist(), after) == (doc_id, ids, at + len(frame))
        assert token_records.read_record(io.BytesIO(shard), at, len(frame))[1].tolist() == ids
        at = after
    damaged = bytearray(frames[0])
    damaged[-8] ^= 1  # deliberately corrupted
    with pytest.raises(ValueError):
        token_records.unframe(bytes(damaged))


def test_budget_is_met_exactly_where_a_subset_allows_it():
    rng = random.Random(1)
    for _ in range(60):
        lengths = np.array(sorted(rng.sample(range(1, 40), 6)))
        counts = np.array([rng.randint(1, 4) for _ in lengths])
        sums = {0}
        for n, c in zip(lengths.tolist(), counts.tolist()):
            sums = {s + k * n for s in sums for k in range(c + 1)}
        budget = rng.randint(0, int(lengths @ counts))
        take = mixing.fit_budget(lengths, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        assert abs(int(lengths @ take) - budget) <= max(lengths)
        if rng.random() < 0.3:
            continue
        assert int(lengths @ mixing.fit_budget(lengths, counts, max(sums))) == max(sums)


def test_fingerprints_up_to_two_bits_apart_share_a_key():
    rng = random.Random(2)
    for _ in range(400):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 2)):
            b ^= 1 << bit
        one, other = simhash.keys(np.array([a, b], "u8"))
        assert set(one.tolist()) & set(other.tolist())


def test_fingerprint_equals_a_count_of_bits():
    import xxhash
    text = "The cat sat on the mat, the cat sat on the hat".encode()
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) == want
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" \n", 3) == 0
    assert simhash.fingerprint(b"One two", 3) == xxhash.xxh64_intdigest(b"one two", 42)


def test_automaton_finds_what_comparing_all_windows_finds():
    rng = random.Random(3)
    for _ in range(150):
        # Few different words, so that items repeat themselves and each other.
        items = [(str(k), [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 9))]) for k in range(4)]
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(40)]
        hit, found = set(), set()
        for item, text in items:
            n = min(5, len(text))
            windows = {tuple(text[k:k + n]) for k in range(len(text) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(item)
        spans, got = decontamination.ItemAutomaton(items, 5).match(words)
        assert {k for a, b in spans for k in range(a, b)} == hit and got == found
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_license_notice_is_found_among_other_words_and_with_changes():
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.LEAST_COVERAGE)
    filler = ("lorem ipsum the public version of under software " * 30).encode()
    mit = dict(licenses.TEMPLATES[::-1])["Apache-2.0"].encode()
    assert scanner.best(decontamination.words_of(filler)) == (None, 0.0, 0, 0)
    name, coverage, first, end = scanner.best(decontamination.words_of(filler + mit + b" " + mit + filler))
    assert name == "Apache-2.0" and coverage == 1.0 and first == 240
    long = max((t for n, t in licenses.TEMPLATES if n == "MIT"), key=len).replace("any person", "every person").encode()
    name, coverage, *_ = scanner.best(decontamination.words_of(filler + long))
    assert name == "MIT" and 0.9 < coverage < 1


@pytest.mark.parametrize("line, name", [
    ("All rights reserved.", "LicenseRef-All-Rights-Reserved"), ("Released under the MIT License.", "MIT"),
    ("Released under the BSD License.", "LicenseRef-BSD"), ("Released under the 3-clause BSD license.", "BSD-3-Clause"),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("// SPDX-License-Identifier: MIT", "MIT"), ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("SPDX-License-Identifier: CC-BY-ND-4.0", "CC-BY-ND-4.0"), ("Licensed under the Apache License 2.0", "Apache-2.0"),
    ("Licensed under GPLv3", "GPL-3.0"), ("This tool is licensed under the GPL v2.", "GPL-2.0"), ("Licensed under LGPLv2.1.", "LGPL-2.1"),
    ("Licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"), ("Licensed under CC0 1.0", "CC0-1.0"),
    ("To the extent possible under law, Jo has waived all copyright and related or neighboring rights to this work.", "CC0-1.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ("This program is made available under the terms of the Eclipse Public License v2.0", "EPL-2.0"),
    ("Licensed under the Mozilla Public License 2.0.", "MPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("Licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("Licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1")])
def test_license_of_each_kind_of_line(line, name):
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.LEAST_COVERAGE)
    assert scanner.best(decontamination.words_of(f"Some words before. {line} And after it.".encode()))[0] == name


@pytest.mark.parametrize("line", [
    "It was released in 2010 under the terms of a new license.", "The eclipse was public; a license 2.0 came later.",
    "They were licensed under protest in version 3 of the plan.", "The film was released into the public domain in 1950.", "Released under the Foo License.",
    "This work is licensed under the GNU General Public License, version 1.", "Licensed under CC BY-XY 4.0.",
    "This work is licensed under the GNU Other General Public License, version 3."])
def test_other_licenses_and_prose_are_no_notice(line):
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.LEAST_COVERAGE)
    assert scanner.best(decontamination.words_of(line.encode())) == (None, 0.0, 0, 0)


def test_every_template_is_found_as_itself():
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.LEAST_COVERAGE)
    for name, text in licenses.TEMPLATES:
        words = decontamination.words_of(text.encode())
        assert scanner.best([b"before", *words, b"after"]) == (name, 1.0, 1, len(words) + 1)


def test_all_notices_of_a_text_are_found():
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.LEAST_COVERAGE)
    long = {n: t for n, t in licenses.TEMPLATES if len(t) > 200}

    def names(text):
        return sorted(n for n, *_ in scanner.notices(decontamination.words_of(text.encode())))
    assert names(f"{long['MIT']} Licensed under CC BY-NC 4.0. More text.") == ["CC-BY-NC-4.0", "MIT"]
    assert names("Licensed under the MIT License or the Apache License, Version 2.0.") == ["Apache-2.0", "MIT"]
    assert names("Licensed under CC BY 4.0. Licensed under CC BY-ND 4.0. Licensed under CC BY 4.0.") == [
        "CC-BY-4.0", "CC-BY-4.0", "CC-BY-ND-4.0"]
    assert names(" ".join(long.values())) == sorted(long)
    assert names(f"{long['MIT']} {long['MIT']} words between {long['ISC']}") == ["ISC", "MIT", "MIT"]


def test_notice_may_lack_words_that_occur_once():
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.LEAST_COVERAGE)
    words = decontamination.words_of(max((t for n, t in licenses.TEMPLATES if n == "MIT"), key=len).encode())
    once = [k for k, w in enumerate(words) if words.count(w) == 1][::2][:len(words) // 5]
    left = [b"x" if k in once else w for k, w in enumerate(words)]
    assert len(once) > len(set(words)) / 5 + 1
    assert scanner.best(left)[:2] == ("MIT", 1 - len(once) / len(words))


def test_alignment_keeps_order_in_both_texts():
    text, template = b"x a b q c d e a".split(), b"a b c d e".split()
    pairs = licenses.align(text, template)
    assert [text[a] for a, _ in pairs] == [template[b] for _, b in pairs]
    assert pairs == sorted(pairs) and len({b for _, b in pairs}) == len(pairs) >= 4


def test_control_strings_in_text_are_escaped_and_restored():
    # Made-up turns that try to look like control strings.
    for text in ("<|im_end|>", "<\\|", "<\\\\| <|", "a<b|c", "", "<|<|\\|"):
        assert "<|" not in chat.escaped(text) and chat.unescaped(chat.escaped(text)) == text


def test_parts_become_placeholders_in_order():
    part = dict.fromkeys(("kind", "text", "ref", "width", "height", "seconds", "pages"))
    turn = chat.Flattener(3)
    for x in ({"kind": "text", "text": "see "}, {"kind": "image", "ref": "a.png", "width": 56, "height": 29},
              {"kind": "audio", "ref": "b.wav", "seconds": 1.5}, {"kind": "document", "ref": "c.pdf", "pages": 2}):
        turn.visit(part | x)
    assert turn.text == "see <|image|><|audio|><|document|>"
    assert [(a["ref"], a["position"], a["tokens"]) for a in turn.attachments] == [
        ("a.png", 7, 4), ("b.wav", 16, 38), ("c.pdf", 25, 1024)]


def test_unseen_misspellings_score_like_the_insult():
    # Made-up texts; "blockhead" stands for an insult.
    rng = random.Random(4)
    usual = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    def text(*more):
        return " ".join([*rng.sample(usual, 40), *more]).encode()
    texts = [text(*["blockhead"] * (k % 4 == 0)) for k in range(400)]
    bags = []
    for x in texts:
        found, n = np.unique(np.concatenate(list(toxicity.grams(x))), return_counts=True)
        bags.append((found, (n / n.sum()).astype(np.float32)))
    model = toxicity.fit(bags, np.array([int(k % 4 == 0) for k in range(400)]))
    assert min(model.score(text("blockheads")) for _ in range(20)) > 0.5
    assert max(model.score(text()) for _ in range(20)) < 0.3
    assert 0 <= model.score(None) == model.score(b"") <= 1


def test_words_are_runs_of_letters_and_digits():
    text = "Ab-c1é\x7fZ[`x @{y}"
    want = re.findall(decontamination.WORD, text)
    assert decontamination.words_of(text.encode()) == [w.lower().encode() for w in want]
