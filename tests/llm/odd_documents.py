"""Small made-up documents with the irregularities that operators must stand."""

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Two words",
    "The quick brown fox jumps over the lazy dog and runs away from the angry farmer.",
    "The quick brown fox jumps over the lazy dog and runs away from the angry farmer.",
    "the QUICK brown fox jumps over the lazy dog and runs away from the angry farmer.",
    "Été à la plage, naïve façade – 你好 世界 🙂 é     end",
    "word " * 30_000,
    "\n".join(f"Line {i} of a long list with its own number {i * i}" for i in range(500)),
    "null\x00byte and tab\tand\r\nbreaks",
]


def odd_rows() -> list[tuple]:
    """(doc_id, text, source, fingerprint): repeated ids, a repeated row, a missing id, a column that operators also add."""
    rows = [(i, text, f"s{i % 2}", "mine") for i, text in enumerate(ODD_TEXTS)]
    return [*rows, rows[5], (5, "another text under a used id", None, None), (None, "no id here", "s1", "mine")]


ODD_SCHEMA = "doc_id long, text string, source string, fingerprint string"
