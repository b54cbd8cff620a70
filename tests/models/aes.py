"""Reference AES implementation (FIPS 197) for decrypting salted envelopes without Spark."""

import base64
import hashlib
from functools import cache, reduce
from operator import xor


@cache
def times(a, b):
    """Multiply two bytes in the finite field GF(2^8)."""
    return b and (a if b & 1 else 0) ^ times(
        a << 1 ^ (0x11B if a & 0x80 else 0), b >> 1
    )


def compute_sbox_value(byte):
    inverse = next(
        (candidate for candidate in range(256) if times(byte, candidate) == 1), 0
    )
    return reduce(
        xor,
        ((inverse << shift | inverse >> 8 - shift) & 255 for shift in range(5)),
        0x63,
    )


SBOX = [compute_sbox_value(byte) for byte in range(256)]
INVERSE_SBOX = {value: byte for byte, value in enumerate(SBOX)}


def expand_round_keys(key):
    num_key_words = len(key) // 4
    words = [list(key[i : i + 4]) for i in range(0, len(key), 4)]
    round_constant = 1
    for index in range(num_key_words, 4 * (num_key_words + 7)):
        word = words[-1]
        if index % num_key_words == 0:
            word = [
                SBOX[word[1]] ^ round_constant,
                SBOX[word[2]],
                SBOX[word[3]],
                SBOX[word[0]],
            ]
            round_constant = times(round_constant, 2)
        elif num_key_words == 8 and index % num_key_words == 4:
            word = [SBOX[byte] for byte in word]
        words.append(list(map(xor, word, words[-num_key_words])))
    return [sum(words[i : i + 4], []) for i in range(0, len(words), 4)]


def decrypt_block(block, round_keys):
    state = list(map(xor, block, round_keys[-1]))
    for round_no in reversed(range(len(round_keys) - 1)):
        state = [
            INVERSE_SBOX[state[(i - 4 * (i % 4)) % 16]] ^ round_keys[round_no][i]
            for i in range(16)
        ]
        if round_no:
            state = [
                reduce(
                    xor,
                    (
                        times(state[i & 12 | (i + k) % 4], factor)
                        for k, factor in enumerate((14, 11, 13, 9))
                    ),
                )
                for i in range(16)
            ]
    return bytes(state)


def decrypt_line(line, passphrase):
    """Decrypt a line and return (record ID, status, plaintext). The plaintext is None on failure."""
    record_id = line.split(",")[0]
    try:
        _, scheme, envelope = line.split(",")
        digest_size = {"md5": 16, "sha256": 32}[scheme]
        data = base64.b64decode(envelope, validate=True)
    except (ValueError, KeyError):
        return record_id, "malformed", None
    if len(data) <= 8 or (len(data) - 8) % digest_size:
        return record_id, "malformed", None
    round_keys = expand_round_keys(
        hashlib.new(scheme, passphrase.encode() + data[:8]).digest()
    )
    decrypted = b"".join(
        decrypt_block(data[offset : offset + 16], round_keys)
        for offset in range(8, len(data), 16)
    )
    if hashlib.new(scheme, decrypted[digest_size:]).digest() != decrypted[:digest_size]:
        return record_id, "integrity", None
    return record_id, "ok", decrypted[digest_size:].split(b"\0")[0].decode()
