"""Codes, thresholds and names for the lexical graph. Jobs use them as overridable defaults."""

# Node type codes and their names.
NODE_TYPES = {
    0: "n_generic",
    1: "n_term",
    2: "n_acception",
    3: "n_definition",
    4: "n_pos",
    5: "n_concept",
    6: "n_flpot",
    7: "n_hub",
    8: "n_chunk",
    9: "n_question",
    10: "n_relation",
    18: "n_data",
    36: "n_data_pot",
    666: "AKI",
    777: "wikipedia",
}

# Node types that represent words.
LEXICAL_NODE_TYPES = (1, 2, 4, 6, 18, 36, 666, 777)

# Semantic relation codes and their default names. Names in a graph's own catalog take precedence;
# relations are selected by code.
SEMANTIC_RELATIONS = {
    1: "r_raff_sem",
    6: "r_isa",
    9: "r_has_part",
    10: "r_holo",
    13: "r_agent",
    14: "r_patient",
    15: "r_lieu",
    16: "r_instr",
    17: "r_carac",
    37: "r_telic_role",
    38: "r_agentif_role",
    41: "r_conseq",
    42: "r_causatif",
    49: "r_time",
    53: "r_make",
    54: "r_product_of",
    70: "r_processus>agent",
    76: "r_processus>patient",
    80: "r_processus>instr",
    119: "r_but",
}
SEMANTIC_CODES = tuple(SEMANTIC_RELATIONS)

# The seventeen relations whose label distribution is reported.
PROFILED_RELATIONS = tuple(
    sorted(
        set(SEMANTIC_RELATIONS.values()) - {"r_but", "r_processus>instr", "r_raff_sem"}
    )
)

# The ten relations that are published and modelled.
MODELLED_RELATIONS = (
    "r_agent",
    "r_carac",
    "r_causatif",
    "r_conseq",
    "r_has_part",
    "r_holo",
    "r_instr",
    "r_isa",
    "r_lieu",
    "r_patient",
)

ISA = "r_isa"
CONSEQUENCE = "r_conseq"

# Relation code that links a word to its hypernym.
ISA_CODE = 6
# Inverse relation pairs: part and whole, consequence and cause, maker and product.
INVERSE_CODES = ((9, 10), (41, 42), (53, 54))
# Relations that a word inherits from its hypernyms: parts, locations and characteristics.
INHERITED_CODES = (9, 15, 17)

# Exclusive lower bounds on the weights of attested and reliable edges.
ATTESTED_WEIGHT = 24
RELIABLE_WEIGHT = 50
# Nodes strictly above this weight make up the small variant of the dataset.
HIGH_NODE_WEIGHT = 50

# Word vector dimensions before and after projection.
VECTOR_DIM = 300
REDUCED_DIM = 20

TRAIN, TEST = SPLITS = ("train", "test")
TRAIN_FRACTION = 0.8
# Both words of a pair must be in the same split, so this fraction splits the pairs roughly 80/20.
TRAIN_WORD_FRACTION = 2 / 3
SEED = 1

# The endpoints of an edge or word pair, and their column names.
ENDPOINTS = ("source", "destination")
PAIR_COLUMNS = ("source_name", "destination_name")
ENDPOINT_ID_COLUMNS = ("source_id", "destination_id")
ENDPOINT_FEATURE_COLUMNS = ("source_features", "destination_features")
