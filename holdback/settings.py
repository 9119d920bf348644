"""Settings shared by all jobs: the filer, reporting periods and account code conventions."""

from __future__ import annotations

import tomllib
import warnings
from dataclasses import dataclass

from holdback.errors import SettingsError


@dataclass(frozen=True)
class Merge:
    """A rule that reports all companies whose name matches a regex as one target company."""

    pattern: str
    target_id: int
    target_name: str


@dataclass(frozen=True)
class PayablesCompany:
    """The company whose withholding comes from accounts-payable lines, and its chart id."""

    company_id: int
    company_name: str
    chart_id: int


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Job parameters. Periods are ``yyyymm`` integers and ranges are inclusive."""

    filer_tax_id: str
    # The month being closed, the range for multi-period jobs, and the year for annual documents.
    period: int
    period_range: tuple[int, int]
    tax_year: int
    # First period of detail included in a close package. Defaults to the period being closed.
    package_from: int | None = None

    # Chart of accounts. The prefixes of an account code identify its parent accounts.
    account_prefix: str = "2519"
    expense_prefix: str = "5"
    bank_prefix: str = "1110"
    group_length: int = 4
    leaf_length: int = 12

    summary_account_range: tuple[int, int] = (2519, 251905059999)
    summary_excluded: tuple[int, ...] = ()

    detail_company_range: tuple[int, int] = (0, 2**63 - 1)
    detail_excluded: tuple[int, ...] = ()
    merges: tuple[Merge, ...] = ()
    trial_merges: tuple[Merge, ...] = ()

    payables_company: PayablesCompany | None = None
    payables_file_marker: str = "Movimiento AP"
    payables_sheet: str = "AP"

    # The tax id that clerks enter when they do not know the real one.
    placeholder_tax_id: str = "9999999999"

    def __post_init__(self) -> None:
        if not isinstance(self.filer_tax_id, str):
            raise SettingsError(
                "filer_tax_id must be text, since it is compared to the letter"
            )
        for period in (*self.package_range, *self.period_range):
            if not (1000 <= period // 100 <= 9999 and 1 <= period % 100 <= 13):
                raise SettingsError(f"{period} is not a period of the form yyyymm")
        for name in ("period_range", "summary_account_range", "detail_company_range"):
            low, high = getattr(self, name)
            if low > high:
                raise SettingsError(f"{name} ends before it starts: {low} to {high}")

    @property
    def package_range(self) -> tuple[int, int]:
        return self.package_from or self.period, self.period

    def require_filer(self) -> str:
        self._warn_if_example()
        return self.filer_tax_id

    def require_payables_company(self) -> PayablesCompany:
        self._warn_if_example()
        if self.payables_company is None:
            raise SettingsError("this job needs the setting payables_company")
        return self.payables_company

    def _warn_if_example(self) -> None:
        if self is DEFAULTS:
            warnings.warn(
                "this job runs with the example settings, whose filer and companies are invented;"
                " pass your own as settings"
            )

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Read settings from a TOML file whose keys are the field names."""
        try:
            with open(path, "rb") as file:
                config = tomllib.load(file)
            for name in config.keys() & {"merges", "trial_merges"}:
                config[name] = [Merge(**merge) for merge in config[name]]
            if "payables_company" in config:
                config["payables_company"] = PayablesCompany(
                    **config["payables_company"]
                )
            return cls(
                **{k: tuple(v) if isinstance(v, list) else v for k, v in config.items()}
            )
        except (OSError, TypeError, ValueError) as error:
            raise SettingsError(
                f"cannot use the settings in {path}: {error}"
            ) from error


# Used when a job is given no settings. Matches the fictional filer in settings.example.toml.
DEFAULTS = Settings(
    filer_tax_id="900000001",
    period=202501,
    period_range=(202401, 202502),
    tax_year=2024,
    package_from=202411,
    summary_excluded=(106, 107),
    detail_company_range=(101, 10**18),
    detail_excluded=(110,),
    payables_company=PayablesCompany(110, "TRUST PAYABLES", 14),
    merges=(Merge("POOLED", 105, "TRUST MERGED"),),
    trial_merges=(
        Merge("POOLED", 105, "TRUST MERGED"),
        Merge("^TRUST ESCROW", 104, "TRUST ESCROWS"),
        Merge("STAGE [0-9]", 103, "TRUST STAGES"),
    ),
)
