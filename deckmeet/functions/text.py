"""SQL expressions for encoding and parsing text file fields. Malformed numbers yield null, never an error."""

# Escape the percent sign, the field delimiter, line breaks and the BOM, which readers strip from the start of a file.
_ESCAPES = {"%": "%25", ";": "%3B", r"\n": "%0A", r"\r": "%0D", r"\uFEFF": "%EF%BB%BF"}


def percent_encoded(text: str) -> str:
    """Percent-encode text for use as a delimited field. Only the characters in ``_ESCAPES`` are replaced."""
    encoded = text
    for character, escape in _ESCAPES.items():
        encoded = f"replace({encoded}, '{character}', '{escape}')"
    needs_escaping = " OR ".join(
        f"contains({text}, '{character}')" for character in _ESCAPES
    )
    return f"if({needs_escaping}, {encoded}, {text})"


def percent_decode(text: str) -> str:
    """Decode text produced by ``percent_encoded``."""
    decoded = text
    for character, escape in reversed(_ESCAPES.items()):
        decoded = f"replace({decoded}, '{escape}', '{character}')"
    return f"if(contains({text}, '%'), {decoded}, {text})"


def contains_ignore_case(text: str, keyword: str) -> str:
    """Check whether the text contains a literal keyword, ignoring case."""
    escaped_keyword = "".join(
        char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in keyword
    )
    return f"({text} RLIKE r'(?iu){escaped_keyword}')"


def whole_number(text: str) -> str:
    """Parse one or more digits as a bigint. Signs and whitespace are not allowed."""
    # Fast path: most counts have one digit, which the cast can validate without the regex.
    return rf"if(octet_length({text}) = 1 OR {text} RLIKE r'\A\d+\z', try_cast({text} AS bigint), NULL)"


def decimal_number(text: str) -> str:
    """Parse digits with an optional fractional part as a double."""
    return rf"if({text} RLIKE r'\A\d+(\.\d+)?\z', try_cast({text} AS double), NULL)"


def parse_size_label(label: str) -> str:
    """Parse a size label such as ``40000``, ``50k`` or ``1.5M``, truncating to an integer."""
    text = f"trim({label})"
    amount = rf"try_cast(regexp_extract({text}, r'\A(\d+(\.\d{{1,6}})?)\d*[kKmM]\z', 1) AS decimal(25, 6))"
    scaled = f"try_cast({amount} * if(right({text}, 1) IN ('k', 'K'), 1000, 1000000) AS bigint)"
    return f"coalesce({whole_number(text)}, {scaled})"


def digest(text: str) -> str:
    """Return the 32-byte SHA-256 digest of the text, as a compact key for equality comparisons."""
    return f"unhex(sha2({text}, 256))"
