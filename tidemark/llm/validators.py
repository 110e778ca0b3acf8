"""Checksum and range validators that filter out false-positive identifier matches."""

import ipaddress
import re
from itertools import cycle

_NOT_A_DIGIT = re.compile("[^0-9]")


def extract_digits(text: str) -> str:
    return _NOT_A_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum (ISO/IEC 7812): double every second digit from the right and sum the digits."""
    return (
        sum(
            sum(divmod(int(digit) * weight, 10))
            for digit, weight in zip(reversed(digits), cycle((1, 2)))
        )
        % 10
        == 0
    )


def is_card_number(text: str) -> bool:
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_iban(text: str) -> bool:
    """Validate the ISO 13616 mod-97 checksum: with the first four characters moved to the end, the remainder is 1."""
    iban = text.replace(" ", "")
    if not 15 <= len(iban) <= 34:
        return False
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def is_routing_number(digits: str) -> bool:
    """Validate the 3-7-1 checksum of a US bank routing number."""
    total = sum(int(digit) * weight for digit, weight in zip(digits, cycle((3, 7, 1))))
    return total > 0 and total % 10 == 0


def is_social_security_number(text: str) -> bool:
    """Check that ``AAA-GG-SSSS`` is outside the ranges that are never issued."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_international_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    """Check that every octet is at most 255. Leading zeros are allowed."""
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Check for a valid IPv6 address with at least three groups, to exclude ``::1`` and ``a::b`` in source code."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3
