"""Default country aliases, used as a fallback for names not in the caller's alias table."""

from types import MappingProxyType

# Maps normalized (lowercase, ASCII-folded) country names in treaty records to three-letter codes.
# Two names also appear with their accented letters removed, as some systems export them that way.
# North Korea is "pkr" rather than the ISO code "prk" to match existing panels; a custom alias can
# override it.
DEFAULT_ALIASES = MappingProxyType(
    {
        "antigua & barbuda": "atg",
        "belgium": "bel",
        "bosnia & herzegovina": "bih",
        "british indian ocean territory": "iot",
        "brunei": "brn",
        "cayman islands": "cym",
        "central african republic": "caf",
        "congo - brazzaville": "cog",
        "congo - kinshasa": "cod",
        "cook islands": "cok",
        "cote d'ivoire": "civ",
        "cte divoire": "civ",
        "czechia": "cze",
        "dominican republic": "dom",
        "falkland islands": "flk",
        "french southern territories": "atf",
        "hong kong sar china": "hkg",
        "kazakhstan": "kaz",
        "laos": "lao",
        "libya": "lby",
        "macao sar china": "mac",
        "macedonia": "mkd",
        "marshall islands": "mhl",
        "mayotte": "myt",
        "micronesia (federated states of)": "fsm",
        "moldova": "mda",
        "montenegro": "mne",
        "myanmar (burma)": "mmr",
        "netherlands antilles": "ant",
        "north korea": "pkr",
        "pitcairn islands": "pcn",
        "russia": "rus",
        "sao tome & principe": "stp",
        "serbia": "srb",
        "so tom & prncipe": "stp",
        "solomon islands": "slb",
        "south georgia & south sandwich islands": "sgs",
        "south korea": "kor",
        "st. helena": "shn",
        "st. kitts & nevis": "kna",
        "st. lucia": "lca",
        "st. pierre & miquelon": "spm",
        "st. vincent & grenadines": "vct",
        "syria": "syr",
        "tanzania": "tza",
        "trinidad & tobago": "tto",
        "turks & caicos islands": "tca",
        "united states": "usa",
        "vietnam": "vnm",
        "wallis & futuna": "wlf",
    }
)

# The same mapping as an inline table, for use in the SQL definitions.
DEFAULT_ALIASES_SQL = (
    "SELECT * FROM (VALUES {}) AS aliases (folded_name, country_iso)\n".format(
        ", ".join(f"($${name}$$, '{code}')" for name, code in DEFAULT_ALIASES.items())
    )
)
