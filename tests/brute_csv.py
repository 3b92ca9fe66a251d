"""A plain character-by-character CSV splitter, used to check the Spark parser."""


def split_records(text: str) -> list[str]:
    records, cur, in_quotes, i = [], [], False, 0
    while i < len(text):
        ch = text[i]
        if ch == '"':
            in_quotes = not in_quotes
            cur.append(ch)
        elif not in_quotes and ch == "\n":
            records.append("".join(cur))
            cur = []
        elif not in_quotes and ch == "\r" and i + 1 < len(text) and text[i + 1] == "\n":
            records.append("".join(cur))
            cur = []
            i += 1
        else:
            cur.append(ch)
        i += 1
    if cur:
        records.append("".join(cur))
    return records


def split_fields(record: str) -> list[str]:
    fields, cur, in_quotes = [], [], False
    for ch in record:
        if ch == '"':
            in_quotes = not in_quotes
            cur.append(ch)
        elif ch == "," and not in_quotes:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def parse(text: str) -> list[list[str]]:
    return [split_fields(r) for r in split_records(text)]
