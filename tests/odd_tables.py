"""Generate small tables with a high rate of edge cases. All content, including the corrupt files, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

from tests.builders import (
    ARCHIVE_MEMBER,
    as_bytes,
    cve,
    envelope,
    file_row,
    zip_content,
)
from vulnsift.functions.cvss.vectors import FAMILIES
from vulnsift.policy import SIGNALS
from vulnsift.schemas import NVD_METRIC_LISTS

EDGE_CASE_TEXTS = (
    *(
        "",
        " ",
        "\t",
        "null",
        "NaN",
        "ALL",
        "#x",
        "=1+1",
        "'",
        '"',
        '""',
        'a"b,c',
        "a\\",
        '\\"',
        "a;b|c",
    ),
    *(
        "line\nbreak",
        "line\r\nbreak",
        "line\rbreak",
        "end\n",
        "naïve ✓",
        "\U0001f600",
        "～",
        "${env:HOME}",
        "%s",
    ),
    *("\x00", "a\x00b", "\x1f", "\x85", "\u2028", "\ufeffx", "\xa0"),
)
EDGE_CASE_IDS = (
    *(
        f" {cve(1)}",
        f"{cve(2)}\n",
        f"\x0b{cve(3)}\t",
        cve(4).lower(),
        cve(5).replace("-", "‑"),
    ),
    *("CVE-2099-", "CVE-2099-123456789", "CVE-99-1", "CVE-２０９９-0001"),
)
EDGE_CASE_NUMBERS = (
    0.0,
    0.4,
    0.39999,
    1.0,
    0.00005,
    0.97315,
    -0.5,
    7.45,
    11.0,
    float("nan"),
)
EDGE_CASE_DATES = (
    "2025-02-30",
    "2025-3-7",
    " 2025-03-07",
    "20250307",
    "2025-03-07junk",
    "9999-12-31",
    "1500-01-01",
)
STATUSES = (
    "Analyzed",
    "Modified",
    "Received",
    "Awaiting Analysis",
    "Rejected",
    "REJECTED",
    "Rejected ",
    "received",
)
DAYS = [date(2025, 2, 24) + timedelta(offset) for offset in range(14)]


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, default, edge_cases=EDGE_CASE_TEXTS):
        """Return the default value (80%), null (5%), or a random edge case (15%; null if there are none)."""
        return self.random.choices(
            [default, None, self.pick(*edge_cases or [None])], [16, 1, 3]
        )[0]

    def some(self, factory, max_items: int = 3):
        return self.mostly(
            [
                self.mostly(factory(), ())
                for _ in range(self.random.randint(0, max_items))
            ],
            ([],),
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def id(self) -> str | None:
        return self.mostly(
            cve(self.pick(1, *[self.random.randint(1, 90)] * 4)),
            EDGE_CASE_IDS * 2 + EDGE_CASE_TEXTS,
        )

    def day_text(self, day: date) -> str | None:
        return self.mostly(
            f"{day - timedelta(self.random.randint(-1, 4))}T01:02:03.000",
            EDGE_CASE_DATES + EDGE_CASE_TEXTS[:3],
        )

    def url(self) -> str | None:
        paths = ("files/1", "exploit", "files/advisories/2", "news")
        return self.mostly(
            f"https://{self.pick('packetstorm', 'PacketStorm', 'vendor')}.example/{self.pick(*paths)}"
        )

    def cvss(self) -> dict:
        family = self.pick(*FAMILIES)
        optional_metrics = self.random.sample(
            list(family.optional), self.pick(0, 0, 2, 6)
        )
        allowed_values = family.base | family.optional
        metrics = [
            f"{name}:{self.pick(*allowed_values[name].split('|'))}"
            for name in (*family.base, *optional_metrics)
        ]
        shuffled = self.random.sample(metrics, len(metrics))
        metrics = self.mostly(
            metrics,
            (
                shuffled,
                shuffled,
                metrics[1:],
                metrics + metrics[:1],
                [*metrics, ""],
                ["E:U"],
            ),
        )
        vector = self.pick(*family.prefixes or [""]) + "/".join(metrics or ["AV:n"])
        return {
            "version": self.mostly(
                self.pick(*family.versions), ("2.0", "3.1", "4.0", "3.2", "")
            ),
            "vectorString": self.mostly(
                vector, (vector, f"{vector}\n", f"E:U/{vector}", "", "/", "RL:O")
            ),
            "baseScore": self.mostly(
                self.random.randint(0, 100) / 10, EDGE_CASE_NUMBERS[:-1]
            ),
            "baseSeverity": self.mostly("HIGH"),
        }

    def configurations(self) -> str | None:
        def make_cpe_match() -> dict:
            vendor = self.pick("acme", "Acme", r"a\:b", "")
            product = self.pick("desk", "hub", "hub:1.0", "hub:2.0")
            criteria = self.mostly(
                f"cpe:2.3:a:{vendor}:{product}", ("cpe:2.3:a:acme", "cpe:/a:b:c:d:e", 7)
            )
            return {
                "vulnerable": self.mostly(True, (False, "true", 1)),
                "criteria": criteria,
            }

        text = json.dumps(
            self.some(
                lambda: {
                    "nodes": self.some(
                        lambda: {"cpeMatch": self.some(make_cpe_match, 5)}
                    )
                }
            )
        )
        return self.mostly(
            text,
            (
                text[:-1],
                f"{text}]",
                text[1:-1],
                text.replace("nodes", "Nodes"),
                "",
                "[3]",
            ),
        )

    def nvd_entry(self, entry_id: int) -> dict:
        def make_metric() -> dict:
            metric_type = self.mostly(
                self.pick("Primary", "Secondary"), ("primary", "Other")
            )
            return {
                "type": metric_type,
                "cvssData": self.mostly(
                    self.cvss(), (self.cvss() | {"baseScore": float("nan")},)
                ),
            }

        def make_tags() -> list | None:
            return self.some(
                lambda: self.pick("Patch", "patch", "Patch ", "Exploit", "Advisory", "")
            )

        run_date = self.pick(*DAYS[:2], *DAYS[3:], DAYS[5], DAYS[5])
        return {
            "entry_id": entry_id,
            "run_date": run_date,
            "fetch_id": self.pick(1, 2),
            "start_index": self.pick(0, 5, 20),
            "total_results": self.mostly(15, (0, 3)),
            "cve_id": self.id(),
            "source_identifier": self.mostly(
                self.pick("a@body.example", "b@body.example")
            ),
            "published": self.day_text(run_date),
            "last_modified": self.day_text(run_date),
            "vuln_status": self.mostly(self.pick(*STATUSES, *STATUSES[:4])),
            "descriptions": self.some(
                lambda: {
                    "lang": self.pick("en", "es", "EN"),
                    "value": self.pick(*EDGE_CASE_TEXTS),
                }
            ),
            "metrics": self.mostly(
                {
                    name: self.some(make_metric)
                    for name in self.random.sample(NVD_METRIC_LISTS, 3)
                },
                (),
            ),
            "refs": self.some(lambda: {"url": self.url(), "tags": make_tags()}, 6),
            "weaknesses": self.some(
                lambda: {
                    "description": self.some(lambda: {"value": self.mostly("CWE-79")})
                }
            ),
            "configurations": self.configurations(),
        }

    def maybe_damaged(self, value) -> bytes:
        valid = as_bytes(value)
        corrupted = (
            b"",
            b" \n",
            valid[:-1],
            valid + b"x",
            valid + valid,
            valid + b",1",
            b"\xef\xbb\xbf" + valid,
        )
        edge_cases = (
            b"\r\n " + valid + b"\n",
            b"[" + valid + b"]",
            b"null",
            b"7",
            valid + b"\xe9",
            b"{'a': 1}",
        )
        return (
            self.pick(*corrupted, *edge_cases) if self.random.random() < 0.2 else valid
        )

    def mitre_file(self, index: int) -> dict:
        def maybe_change_type(value):
            return (
                self.pick("text", 3, {"a": 1}, [1, [2]])
                if self.random.random() < 0.05
                else value
            )

        def make_metrics() -> dict:
            extra_fields = {
                self.pick(
                    "scope", "Scope", "Description", "Mitre_x", "x", "a.b c"
                ): self.mostly("N")
            }
            names = self.random.sample(
                ["cvssV4_0", "cvssV3_1", "cvssV3_0", "cvssV2_0", "other"], 2
            )
            return {
                name: self.mostly(self.cvss() | extra_fields, ({},)) for name in names
            }

        def make_product() -> dict:
            versions = self.some(
                lambda: {
                    "version": self.mostly("1.0"),
                    "status": self.mostly("affected"),
                }
            )
            return {
                "product": self.mostly("Desk"),
                "versions": maybe_change_type(versions),
            }

        cna = {
            "descriptions": self.some(lambda: {"value": self.pick(*EDGE_CASE_TEXTS)}),
            "problemTypes": self.some(
                lambda: {
                    "descriptions": self.some(lambda: {"description": self.mostly("x")})
                }
            ),
            "references": self.some(lambda: maybe_change_type({"url": self.url()})),
            "metrics": self.some(make_metrics),
            "affected": self.some(make_product),
            "replacedBy": self.mostly([self.id()], ([], [5], "text")),
        }
        metadata = {
            "cveId": maybe_change_type(self.id()),
            "state": self.mostly(self.pick("PUBLISHED", "REJECTED"), ("rejected",)),
            "assignerShortName": self.mostly("acme"),
            "dateUpdated": self.mostly("2025-01-01"),
        }
        content = {
            "cveMetadata": metadata,
            "containers": {
                "cna": {key: maybe_change_type(value) for key, value in cna.items()}
            },
        }
        folder = self.pick(
            *["2098/0xxx/", "2099/"] * 4,
            "",
            "007/a/b/c/",
            "/",
            "a b=%/",
            "años/",
            "_drafts/",
        )
        return file_row(
            f"{folder}{index}{self.pick(*['.json'] * 9, '.JSON')}",
            self.maybe_damaged(content),
        )

    def envelope(self, sha: str, content: bytes) -> dict:
        text = envelope(sha, content)["content"]
        return {
            "sha": sha,
            "content": self.mostly(
                text, (" \n", "<p>Busy</p>", text[1:], text.replace("\n", "\r\n "))
            ),
        }

    def note(self, index: int) -> dict:
        cve_id = cve(self.random.randint(1, 90))
        header = self.pick(
            *["#### Github\n-"] * 3,
            "#### GITHUB \r\n\x0b-",
            "#### Github\ntext\n#### github-",
            "-",
        )
        footer = self.pick(
            "",
            "",
            "",
            "No PoCs found on GitHub currently.",
            "no pocs found on github currently.",
        )
        listed_ids = self.pick(
            cve_id,
            cve_id,
            cve_id,
            f"{cve_id}0",
            f"{cve_id.lower()} {cve_id}",
            f"{cve(1)} {cve_id}",
        )
        folder = self.pick(
            f"{2000 + index}",
            f"old/{2000 + index}",
            f"y{2000 + index}",
            f"{20000 + index}",
        )
        return {
            "file_path": f"{folder}/{cve_id}.md",
            "content": f"{cve(2)}\n{header} {'x' * 9000}\n{listed_ids}\n{footer}",
        }

    def scoring_input(self, row_id: int) -> dict:
        nvd = self.mostly(self.cvss(), ()) or {}
        mitre = self.cvss()
        signals = {
            name.lower(): self.mostly(self.pick(0, 1), (2, -1)) for name in SIGNALS
        }
        flags = (
            "epss_above_threshold",
            "mitre_packetstorm",
            "nvd_patch",
            "nvd_has_reference",
        )
        return signals | {
            **{name: self.pick(True, False, None) for name in flags},
            "row_id": row_id,
            "cve_id": self.id(),
            "nvd_vectorstring": nvd.get("vectorString"),
            "nvd_version": nvd.get("version"),
            "nvd_vulnerability_status": self.pick(*STATUSES, None, None),
            "mitre_vectorstring": mitre["vectorString"],
            "mitre_version": mitre["version"],
            "mitre_report_state": self.pick("PUBLISHED", "REJECTED", None),
            "mitre_references": self.pick("https://vendor.example", "", " ", None),
        }

    def kev_entry(self, index: int) -> dict:
        catalog_version = f"{self.pick(*DAYS[::3]):%Y.%m.%d}"
        return {
            "kev_entry_id": -index,
            "catalog_version": self.mostly(
                catalog_version,
                ("2025.02.30", "2025.3.7", "2025-03-07", "2025.03.07\n"),
            )
            or "",
            "cve_id": self.id(),
            "date_added": self.day_text(DAYS[0]),
            "due_date": self.day_text(DAYS[11]),
            "known_ransomware_campaign_use": self.mostly(
                self.pick("Known", "Unknown"), ("known", "Known ", "")
            ),
        }

    def epss_line(self, index: int) -> dict:
        file_name = f"epss_scores-{self.pick(*DAYS[:6], *DAYS[8:11], DAYS[12])}.csv.gz"
        return {
            "line_id": index * 7919 % 1009,
            "file_name": self.mostly(
                file_name,
                (f"x{file_name}", f"{file_name}\n", "epss_scores-2025-02-30.csv.gz"),
            )
            or "",
            "cve": self.id(),
            "epss": self.mostly(
                self.random.randint(0, 100_000) / 100_000, EDGE_CASE_NUMBERS
            ),
            "percentile": self.mostly(
                self.random.randint(0, 100_000) / 100_000,
                (*EDGE_CASE_NUMBERS, float("inf")),
            ),
        }

    def exploit(self) -> dict:
        return {
            "exploit_id": self.random.randint(1, 40),
            "description": self.pick(*EDGE_CASE_TEXTS),
            "platform": self.pick(*EDGE_CASE_TEXTS),
            "date_published": self.day_text(DAYS[3]),
            "codes": self.mostly(
                ";".join(filter(None, ["OSVDB-1", *(self.some(self.id, 2) or [])]))
            ),
        }

    def listing(self, watch_id: int) -> dict:
        listed_at = datetime(2025, 2, 23) + timedelta(
            minutes=self.random.randint(0, 16 * 24 * 60)
        )
        return {
            "watch_id": watch_id,
            "team_id": self.pick(1, 1, 2, 3, watch_id),
            "asset_id": self.mostly(self.random.randint(1, 9), ()),
            "cve_id": self.id(),
            "listed_at": self.mostly(
                listed_at,
                (datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 59, 59)),
            ),
        }

    def tables(self) -> dict[str, list[dict]]:
        def make_cve_ids() -> list | None:
            return self.mostly(
                self.some(self.id, 2), ("text", [7, self.id(), [cve(80)]], {})
            )

        def make_metasploit_payload() -> bytes:
            return self.maybe_damaged(
                {
                    f"module{n}": self.mostly({"references": make_cve_ids()}, (3, {}))
                    for n in range(2)
                }
            )

        def make_nuclei_payload() -> bytes:
            lines = [
                self.maybe_damaged({"ID": self.mostly(self.id(), (5, [cve(81)]))})
                for _ in range(3)
            ]
            return self.pick(b"\n", b"\r\n").join(lines)

        def make_vulncheck_archive(index: int) -> dict:
            member = self.pick(*[ARCHIVE_MEMBER] * 6, f"old/{ARCHIVE_MEMBER}")
            content = zip_content(
                self.maybe_damaged(
                    [self.mostly({"cve": make_cve_ids()}, (3, {})) for _ in range(3)]
                ),
                member,
            )
            return file_row(
                f"lists/{index}.zip", self.mostly(content, (content[:40],)) or b""
            )

        return {
            "nvd_entries": self.with_copies(
                [self.nvd_entry(i - 50) for i in range(700)]
            ),
            "mitre_files": [self.mitre_file(i) for i in range(250)],
            "kev_entries": [self.kev_entry(i) for i in range(250)],
            "epss_scores": [self.epss_line(i) for i in range(1000)],
            "exploitdb_rows": self.with_copies([self.exploit() for _ in range(90)]),
            "metasploit_blobs": self.with_copies(
                [self.envelope(f"m{i}", make_metasploit_payload()) for i in range(50)]
            ),
            "nuclei_blobs": self.with_copies(
                [self.envelope(f"n{i}", make_nuclei_payload()) for i in range(40)]
            ),
            "github_notes": [self.note(i) for i in range(90)],
            "project_zero_tree": self.with_copies(
                [{"tree_path": self.mostly(f"a/{self.id()}.md")} for _ in range(40)]
            ),
            "vulncheck_archives": [make_vulncheck_archive(i) for i in range(40)],
            "watchlist": self.with_copies([self.listing(i) for i in range(600)]),
            "scoring_inputs": [self.scoring_input(i * 7919 % 1009) for i in range(900)],
        }
