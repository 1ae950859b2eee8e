from hashlib import sha256

from mailframe.llm import fingerprints


def test_every_document_is_compared_with_the_next_one(docs, invented, monkeypatch):
    monkeypatch.setattr(fingerprints, "DOCUMENTS_IN_PART", 40)
    got = {r.doc_id: r for r in fingerprints.compare(docs).collect()}
    order = sorted(invented, reverse=True, key=lambda r: r[0])
    assert len(got) == len(order)
    for (i, text, *_), (_, after, *_) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert r.fingerprint == fingerprints.fingerprint(text) and r.edited_fingerprint == fingerprints.fingerprint(edited)
        assert (r.near_edited == 1) == (text == edited) and (r.near_next == 1) == (text == after)
        assert 0 <= r.near_next <= 1


def test_edits_are_found_in_their_paragraph():
    lines = [f"Line {i} says so. It ends here." for i in range(40)]
    other = [*lines]
    other[17] = "Line 17 is new. It ends here."
    one, two = fingerprints.fingerprint("\n".join(lines)), fingerprints.fingerprint("\n".join(other))
    assert fingerprints.edited_paragraphs(one, two) == [17]
    assert fingerprints.edited_paragraphs(one, one) == []
    assert fingerprints.fingerprint("a\n") != fingerprints.fingerprint("a") != fingerprints.fingerprint("")


def test_half_of_a_text_without_sentences_is_found_again():
    """Made-up texts without a blank after any full stop, or without any stop."""
    chinese = "".join(f"第{i}句話在這裡結束。" for i in range(40))
    for text in (chinese, chinese.replace("。", ""), "x" * 300, " ".join(f"word{i}" for i in range(60))):
        half = len(text) // 2
        one, two = fingerprints.fingerprint(text), fingerprints.fingerprint(text[:half] + "q7" * half)
        assert 0 < fingerprints.likeness(one, two) < 1
        assert "".join(fingerprints._leaves(text)).replace("\n", "") == text
    assert fingerprints.edited_paragraphs(fingerprints.fingerprint("一。二"), fingerprints.fingerprint("一。 二")) == [0]


def test_fingerprints_of_odd_rows(odd_docs, no_docs):
    assert fingerprints.compare(odd_docs).count() == odd_docs.count()
    assert fingerprints.compare(no_docs).count() == 0
    one = odd_docs.limit(1)
    assert fingerprints.compare(one).first().near_next == 1
