"""A character-by-character CSV reader used as the brute-force reference in tests.

Fields are comma-separated; a double-quoted field may hold commas, line breaks
and doubled quotes; a record ends at CRLF or LF outside quotes.
"""

from __future__ import annotations


def split_records(text: str):
    """Yield (start line number, record text without terminator)."""
    line = 1
    start = 1
    buf = []
    in_quotes = False
    i = 0
    n = len(text)
    while i < n:
        ch = text[i]
        if ch == '"':
            in_quotes = not in_quotes
            buf.append(ch)
        elif ch == "\n":
            line += 1
            if in_quotes:
                buf.append(ch)
            else:
                rec = "".join(buf)
                if rec.endswith("\r"):
                    rec = rec[:-1]
                yield start, rec
                buf = []
                start = line
        else:
            buf.append(ch)
        i += 1
    if buf:
        yield start, "".join(buf)


def split_fields(record: str):
    """Split one record into (value, was_quoted) pairs."""
    fields = []
    i = 0
    n = len(record)
    while True:
        if i < n and record[i] == '"':
            j = i + 1
            val = []
            while j < n:
                if record[j] == '"':
                    if j + 1 < n and record[j + 1] == '"':
                        val.append('"')
                        j += 2
                        continue
                    break
                val.append(record[j])
                j += 1
            fields.append(("".join(val), True))
            j += 1
            k = record.find(",", j)
            if k < 0:
                break
            i = k + 1
        else:
            k = record.find(",", i)
            if k < 0:
                fields.append((record[i:], False))
                break
            fields.append((record[i:k], False))
            i = k + 1
    return fields


def file_records(lines):
    """Non-empty records after the header of one file's (line_no, line) pairs."""
    text = "".join(line for _, line in sorted(lines))
    records = [(s, r) for s, r in split_records(text) if r != ""]
    return records[1:]
