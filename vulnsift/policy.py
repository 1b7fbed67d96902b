"""Scoring configuration: exploitation signals, thresholds and exploit maturity settings."""

from dataclasses import dataclass
from typing import Literal

# The ten exploitation signals, in report column order.
SIGNALS = (
    "KEV",
    "Ransomware_Affiliation",
    "EPSS_Above_Threshold",
    "ExploitDB",
    "Metasploit_Module",
    "POC_In_Github",
    "Google_Project_Zero",
    "Nuclei",
    "Vulncheck_KEV",
    "Mitre_PacketStorm",
)

# Signals that directly mark a CVE as exploited. To avoid label leakage, they must be excluded from any model or
# strategy that is evaluated on finding such CVEs.
KNOWN_EXPLOITED_SIGNALS = ("KEV", "Ransomware_Affiliation", "Vulncheck_KEV")

EPSS_THRESHOLD = 0.4


@dataclass(frozen=True)
class Policy:
    """Settings for deriving exploit maturity from signals.

    Attributes:
        maturity: ``count`` weights all signals equally; ``rules`` matches specific signal combinations.
        epss_threshold: Minimum EPSS score that counts as a signal.
        poc_from: Minimum signal count for "proof of concept" in ``count`` mode.
        functional_from: Minimum signal count for "functional" in CVSS v2 and v3.
        high_from: Minimum signal count for "high" in CVSS v2 and v3.
        attacked_from: Minimum signal count for "attacked" in CVSS v4.
        legacy: Reproduce legacy reports, including their bugs: NVD's ``cvssMetricV40`` list is ignored, only the
            characters ``E:`` are stripped from a publisher's temporal metrics, and every fix is treated as temporary.
    """

    maturity: Literal["count", "rules"] = "count"
    epss_threshold: float = EPSS_THRESHOLD
    poc_from: int = 1
    functional_from: int = 4
    high_from: int = 7
    attacked_from: int = 5
    legacy: bool = False

    def __post_init__(self) -> None:
        if self.maturity not in ("count", "rules"):
            raise ValueError(
                f"maturity must be 'count' or 'rules', not {self.maturity!r}"
            )
        if not 0 <= self.epss_threshold <= 1:
            raise ValueError("epss_threshold must lie between 0 and 1")
        if not (
            self.poc_from <= self.functional_from <= self.high_from
            and self.poc_from <= self.attacked_from
        ):
            raise ValueError(
                "a higher maturity level cannot need fewer signals than a lower one"
            )


DEFAULT_POLICY = Policy()
