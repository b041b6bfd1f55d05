"""Validators for the checksums and structure embedded in credentials."""

import base64
import hashlib
import json
import string
import zlib

BASE36 = string.digits + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# The alphabet and the generator polynomial of Bech32 (BIP 173).
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_base62_crc(token: str) -> bool:
    """Check that the last six characters are the Base62 CRC-32 of the payload after the prefix."""
    body = token.rpartition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def has_base36_crc(token: str) -> bool:
    """Check that the last seven characters are the Base36 CRC-32 of the rest of the token."""
    return _decode_base_n(token[-7:], BASE36) == zlib.crc32(token[:-7].encode())


def has_base58_check(token: str) -> bool:
    """Verify the Base58Check checksum: the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_check(token: str) -> bool:
    """Verify the Bech32 checksum of the token, including its human-readable prefix."""
    prefix, _, body = token.lower().rpartition("1")
    hrp = prefix.encode()
    checksum = 1
    for value in [
        *(c >> 5 for c in hrp),
        0,
        *(c & 31 for c in hrp),
        *map(BECH32.index, body),
    ]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


def has_signed_header(token: str) -> bool:
    """Check that a JWT header is a JSON object that specifies a signing algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(token.partition(".")[0] + "=="))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and header.get("alg") not in (None, "none")


def _decode_base_n(digits: str, alphabet: str) -> int:
    number = 0
    for digit in digits:
        number = number * len(alphabet) + alphabet.index(digit)
    return number
