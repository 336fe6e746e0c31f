"""Small SentencePiece models for tests, written byte by byte."""

import struct

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _varint(n):
    out = b""
    while n > 127:
        out += bytes([n & 127 | 128])
        n >>= 7
    return out + bytes([n])


def _part(field, data):
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def unigram_model(scores):
    """Unigram model with byte fallback whose pieces have the given scores."""
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{b:02X}>", 0.0, BYTE) for b in range(256)]
    pieces += [(text, score, NORMAL) for text, score in scores.items()]
    out = b"".join(_part(1, _part(1, text.encode()) + b"\x15" + struct.pack("<f", score) + b"\x18" + _varint(kind))
                   for text, score, kind in pieces)
    trainer = b"\x18\x01" + _varint(35 << 3) + b"\x01"  # unigram, byte fallback
    normalizer = _part(1, b"identity") + b"\x18\x01\x20\x00"  # a blank in front, white space kept
    return out + _part(2, trainer) + _part(3, normalizer)
