"""Secret scans. All keys, tokens and passwords here are made up for the tests."""

import base64
import hashlib
import json
import re

from refinery.llm import secrets


def encoded(tag, content):
    size = len(content)
    head = bytes([size]) if size < 128 else bytes([128 + (size.bit_length() + 7) // 8]) + size.to_bytes((size.bit_length() + 7) // 8, "big")
    return bytes([tag]) + head + content


def text64(data):
    return base64.b64encode(data).decode()


def url64(value):
    return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")


NUMBER = encoded(2, b"\0")
KEY = encoded(0x30, NUMBER + encoded(0x30, encoded(6, b"\x2a\x86\x48")) + encoded(4, bytes(range(200))))
PUBLIC = encoded(0x30, encoded(0x30, encoded(6, b"\x2a\x86\x48")) + encoded(3, bytes(range(200))))
part = lambda data: len(data).to_bytes(4, "big") + data
SSH = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + (1).to_bytes(4, "big") + part(b"p" * 50) + part(b"s" * 120)
SIGNED = ".".join([url64({"alg": "HS256"}), url64({"sub": "x"}), "c2ln"])


def kinds(text):
    return [(kind, text[a:b]) for kind, a, b in secrets.secret_spans(text)]


def test_plain_patterns():
    assert kinds("Password = 'abcd1234'; token: short") == [("assign", "Password = 'abcd1234")]
    assert kinds("password: token=abcdefgh") == [("assign", "password: token=abcdefgh")]
    assert kinds("secret=api_key: abcdefghijkl") == []
    assert kinds("é AKIA" + "B" * 12 + " AKIA" + "B" * 11) == [("access", "AKIA" + "B" * 12)]
    assert kinds("x" + "0a" * 16 + " " + "0a" * 15) == [("hex", "0a" * 16)]


def test_encoded_keys_need_their_structure():
    wrapped = "\n".join(re.findall(".{1,64}", text64(KEY)))
    assert kinds(f"-----BEGIN KEY-----\n{wrapped}\n-----END KEY-----") == [("key", wrapped)]
    assert kinds(f"a {text64(SSH)} b") == [("key", text64(SSH))]
    assert ("key", KEY.hex().upper()) in kinds(f"a {KEY.hex().upper()} b")
    for other in (PUBLIC, KEY[:-30], KEY[:1] + b"\x05" + KEY[2:], b"0" * 90):
        assert not [k for k, _ in kinds(f"a {text64(other)} b") if k == "key"]


def test_keys_of_numbers_and_files_of_many_keys():
    numbers = lambda count: encoded(0x30, NUMBER + encoded(2, bytes(range(1, 40))) * count)
    found = {count: kinds(f"a {text64(numbers(count))} b") for count in range(1, 10)}
    assert {count for count, spans in found.items() if spans} == {5, 8, 9}
    for count in (1, 17, 300):
        many = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + count.to_bytes(4, "big") + part(b"p" * 50) * count + part(b"s" * 120)
        assert kinds(f"a {text64(many)} b") == [("key", text64(many))]
        assert kinds(f"a {text64(many[:-60])} b") == []


def test_keys_in_quoted_and_indented_text():
    for key in (KEY, SSH):
        lines = re.findall(".{1,64}", text64(key))
        for gap in ("\\n", "\\r\\n", "\\\\n", "\n    ", "\r\n\t", " \n "):
            assert kinds(gap.join(["-----BEGIN KEY-----", *lines, "-----END KEY-----"])) == [("key", gap.join(lines))]
    slashes = encoded(0x30, NUMBER + encoded(0x30, encoded(6, b"\x2a\x86\x48")) + encoded(4, b"\xff" * 99))
    quoted = json.dumps({"private": "BEGIN\n" + text64(slashes) + "\nEND"}).replace("/", "\\/")
    assert kinds(quoted) == [("key", text64(slashes).replace("/", "\\/"))]


def test_keys_after_other_values():
    whole = lambda size: encoded(0x30, NUMBER * 2 + encoded(4, bytes(range(size))))
    one, two = (text64(whole(size)) for size in (101, 104))
    public = text64(encoded(0x30, encoded(0x30, encoded(6, b"\x2a\x86\x48")) + encoded(3, bytes(range(100)))))
    assert "=" not in one + two + public
    for gap in ("\n", "\\n", "\n  "):
        assert kinds(gap.join([public, one, two, public, one])) == [("key", one), ("key", two), ("key", one)]
    many = "\n".join([public, one] * 20_000)
    assert len(kinds(many)) == 20_000


def test_signed_tokens_need_their_header():
    assert kinds(f"see {SIGNED}, ok") == [("token", SIGNED)]
    assert kinds(".".join([url64({"typ": "none at all"}), url64({"sub": "x"}), "c2ln"])) == []


def test_tables(spark):
    rows = [(1, None, 5), (2, "", 5), (2, "token=12345678 and more", 5), (None, f"{SIGNED} password=abcdefgh", 5), (4, "ew" * 100_000 + "M" * 100_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    assert [len(r.spans) for r in secrets.find_secrets(docs).collect()] == [0, 0, 1, 2, 0]
    clean = secrets.redact(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.collect()][:4] == [None, "", "[secret] and more", "[secret] [secret]"]
    assert secrets.redact(docs.limit(0)).collect() == []


def test_listing(spark, tmp_path):
    text = f"Token: abcdefgh {SIGNED} " + "f" * 40
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    one, two = secrets.secrets_by_document(spark, str(tmp_path)).orderBy("doc_id").collect()
    at = len(text) - 40
    plain = f"assign:0:15,hex:{at}:{at + 40}"
    assert (one.n_assign, one.n_access, one.n_hex, one.base_sha256) == (1, 0, 1, hashlib.sha256(plain.encode()).hexdigest())
    assert one.spans == f"assign:0:15,token:16:{16 + len(SIGNED)},hex:{at}:{at + 40}"
    assert (two.n_assign, two.spans, two.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
