"""Default Audi and BMW model name mappings, used by label preparation when no mapping table is provided."""

# Stage 1: map alternate spellings, engine variants and performance variants to the canonical model.
SPELLINGS = {
    "335": "3 Series",
    "4": "4 Series",
    "428I (USA)": "4 Series",
    "530D": "5 Series",
    "530D (EUR)": "5 Series",
    "M5": "5 Series",
    "630dx (630dx)": "6 Series",
    "640dx (640dx)": "6 Series",
    "S5": "A5",
    "rs 7": "A7",
    "SQ5": "Q5",
}

# Stage 2: map models to their family, which is treated as a single class in training.
FAMILIES = {
    "X1": "X Series",
    "X2": "X Series",
    "X3": "X Series",
    "X4": "X Series",
    "X5": "X Series",
    "X6": "X Series",
    "i3": "i",
    "i8": "i",
    "Z3": "Z Series",
    "Z4": "Z Series",
}
