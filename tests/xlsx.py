"""A minimal workbook writer for tests: one sheet, shared or inline strings,
numeric cells, and skipped cells for None."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape


def _ref(col: int, row: int) -> str:
    name, col = "", col + 1
    while col:
        col, r = divmod(col - 1, 26)
        name = chr(65 + r) + name
    return f"{name}{row}"


def write_workbook(path: str, rows: list[list], inline_columns: tuple[int, ...] = ()) -> None:
    shared: list[str] = []
    body = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            if v is None:
                continue
            if isinstance(v, str):
                if c in inline_columns and r > 1:
                    cells.append(f'<c r="{_ref(c, r)}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
                else:
                    shared.append(v)
                    cells.append(f'<c r="{_ref(c, r)}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{_ref(c, r)}"><v>{v!r}</v></c>')
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="Data" sheetId="1" r:id="rIdSheet"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                   '<Relationship Id="rIdSheet" Type="worksheet" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(
            f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>")
