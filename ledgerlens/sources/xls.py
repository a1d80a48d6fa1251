"""Cell text of the first sheet of a legacy binary (.xls) workbook.

Such a workbook is a compound file: sectors chained by an allocation table,
with one stream of BIFF8 records.  The records before the first sheet hold its
position and the shared strings; those of the sheet hold one cell or a run of
cells each.  It is called on executors, one workbook at a time, by
``mapInPandas``.
"""

from __future__ import annotations

import struct

from .xlsx import UnreadableWorkbook

_SIGNATURE = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"
_LAST_SECTOR = 0xFFFFFFFA  # greater numbers end a chain or mark a sector's use

# Record types.
_EOF, _CONTINUE, _SHEET, _SHARED_STRINGS = 0x0A, 0x3C, 0x85, 0xFC
_SHORT_NUMBERS, _BLANKS, _SHARED_TEXT, _BLANK = 0xBD, 0xBE, 0xFD, 0x201
_NUMBER, _TEXT, _SHORT_NUMBER, _FORMULA, _FORMULA_TEXT = 0x203, 0x204, 0x27E, 0x06, 0x207


def _chain(start: int, table: list[int]) -> list[int]:
    """Sector numbers from ``start`` to the end of its chain."""
    out = []
    while start <= _LAST_SECTOR:
        if len(out) > len(table):
            raise UnreadableWorkbook("sector chain without end")
        out.append(start)
        start = table[start]
    return out


def _workbook_stream(content: bytes) -> bytes:
    """The stream of records inside the compound file."""
    if content[:8] != _SIGNATURE:
        raise UnreadableWorkbook("not a compound file")
    shift, small_shift = struct.unpack_from("<HH", content, 30)
    directory, = struct.unpack_from("<I", content, 48)
    small_limit, small_start, _, more, _ = struct.unpack_from("<5I", content, 56)
    size = 1 << shift

    def sector(n: int) -> bytes:
        return content[(n + 1) * size:(n + 2) * size]

    def numbers(data: bytes) -> list[int]:
        return list(struct.unpack(f"<{len(data) // 4}I", data[:len(data) // 4 * 4]))

    tables = numbers(content[76:512])
    seen = set()
    while more <= _LAST_SECTOR and more not in seen:
        seen.add(more)
        *listed, more = numbers(sector(more))
        tables += listed
    table = [n for t in tables if t <= _LAST_SECTOR for n in numbers(sector(t))]

    def stream(start: int) -> bytes:
        return b"".join(map(sector, _chain(start, table)))

    entries = stream(directory)
    found = {}
    for at in range(0, len(entries) - 127, 128):
        length, = struct.unpack_from("<H", entries, at + 64)
        name = entries[at:at + max(length - 2, 0)].decode("utf-16-le", "replace")
        found.setdefault(name, struct.unpack_from("<II", entries, at + 116))
    start, length = found["Workbook"]
    if length >= small_limit:
        data = stream(start)
    else:
        shared, small = stream(found["Root Entry"][0]), 1 << small_shift
        data = b"".join(shared[n * small:(n + 1) * small]
                        for n in _chain(start, numbers(stream(small_start))))
    if len(data) < length:
        raise UnreadableWorkbook("cut off")
    return data[:length]


def _records(data: bytes, at: int):
    """Type and body of each record from ``at`` to the end of its part."""
    kind = None
    while kind != _EOF:
        kind, length = struct.unpack_from("<HH", data, at)
        body = data[at + 4:at + 4 + length]
        if len(body) < length:
            raise UnreadableWorkbook("cut off")
        yield kind, body
        at += 4 + length


class _Blocks:
    """Reads on over the bodies of a record and those that continue it."""

    def __init__(self, blocks: list[bytes]):
        self.blocks, self.block, self.at = blocks, 0, 0

    def left(self) -> int:
        """Unread bytes of the block; goes on to the next one at its end."""
        while self.at == len(self.blocks[self.block]):
            self.block, self.at = self.block + 1, 0
        return len(self.blocks[self.block]) - self.at

    def take(self, n: int) -> bytes:
        out = b""
        while len(out) < n:
            step = min(n - len(out), self.left())
            out += self.blocks[self.block][self.at:self.at + step]
            self.at += step
        return out

    def text(self, length_format: str = "<H") -> str:
        """A string: its length, flags, characters of one or two bytes, then
        formatting.  Characters that go on in the next block start there with
        new flags, which may change their width."""
        length, = struct.unpack(length_format, self.take(struct.calcsize(length_format)))
        flags = self.take(1)[0]
        runs = struct.unpack("<H", self.take(2))[0] if flags & 8 else 0
        extra = struct.unpack("<I", self.take(4))[0] if flags & 4 else 0
        parts, block = [], self.block
        while length:
            left = self.left()
            if self.block != block:
                flags, block, left = self.take(1)[0], self.block, left - 1
            width = 2 if flags & 1 else 1
            count = min(length, left // width)
            if not count:
                raise UnreadableWorkbook("character cut in two")
            parts.append(self.take(count * width).decode("utf-16-le" if width == 2 else "latin-1", "replace"))
            length -= count
        self.take(4 * runs + extra)
        return "".join(parts)


def _short_number(bits: int) -> float:
    """A number in four bytes: an integer or the upper half of a double, in
    hundredths if the lowest bit is set."""
    if bits & 2:
        value = float((bits >> 2) - (1 << 30 if bits >> 31 else 0))
    else:
        value, = struct.unpack("<d", struct.pack("<II", 0, bits & 0xFFFFFFFC))
    return value / 100 if bits & 1 else value


def _number_text(value: float) -> str:
    return str(int(value)) if value.is_integer() and abs(value) < 1e15 else repr(value)


def _sheet_cells(data: bytes, at: int, shared: list[str]):
    """Row, column and text (None if blank) of each cell of a sheet."""
    formula = None
    for kind, body in _records(data, at):
        if kind == _FORMULA_TEXT and formula:
            yield *formula, _Blocks([body]).text()
        if kind not in (_SHORT_NUMBERS, _BLANKS, _SHARED_TEXT, _BLANK, _NUMBER, _TEXT, _SHORT_NUMBER, _FORMULA):
            continue
        row, column = struct.unpack_from("<HH", body)
        if kind == _SHORT_NUMBERS:
            for i, (_, bits) in enumerate(struct.iter_unpack("<HI", body[4:-2])):
                yield row, column + i, _number_text(_short_number(bits))
        elif kind == _BLANKS:
            for i in range((len(body) - 6) // 2):
                yield row, column + i, None
        elif kind == _SHARED_TEXT:
            yield row, column, shared[struct.unpack_from("<I", body, 6)[0]]
        elif kind == _TEXT:
            yield row, column, _Blocks([body[6:]]).text()
        elif kind == _SHORT_NUMBER:
            yield row, column, _number_text(_short_number(struct.unpack_from("<I", body, 6)[0]))
        elif kind == _BLANK:
            yield row, column, None
        elif kind == _FORMULA and body[12:14] == b"\xff\xff":  # its text, if any, follows
            formula = row, column
            yield row, column, None
        else:
            yield row, column, _number_text(struct.unpack_from("<d", body, 6)[0])


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of cell text (None for empty cells).

    Rows without any cell are left out.  Raises ``UnreadableWorkbook`` when
    the bytes are not a whole BIFF8 workbook.
    """
    try:
        data = _workbook_stream(content)
        sheet, strings, last = None, [], None
        for kind, body in _records(data, 0):
            if kind == _SHEET and sheet is None:
                sheet, = struct.unpack_from("<I", body)
            elif kind == _SHARED_STRINGS or (kind == _CONTINUE and last == _SHARED_STRINGS):
                strings.append(body)
            last = last if kind == _CONTINUE else kind
        if sheet is None:
            raise UnreadableWorkbook("no sheet")
        shared = []
        if strings:
            blocks = _Blocks(strings)
            _, count = struct.unpack("<II", blocks.take(8))
            shared = [blocks.text() for _ in range(count)]
        rows: dict[int, dict[int, str | None]] = {}
        for row, column, value in _sheet_cells(data, sheet, shared):
            rows.setdefault(row, {})[column] = value
    except (struct.error, IndexError, KeyError, OverflowError) as exc:
        raise UnreadableWorkbook(str(exc)) from exc
    return [[cells.get(i) for i in range(max(cells) + 1)] for _, cells in sorted(rows.items())]
