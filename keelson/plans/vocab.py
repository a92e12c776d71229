"""Names used by the producer's action log."""

# Operations an action record can carry, as the producer writes them.
OPERATIONS = ("NEW_TEAM", "NEW_MEMBER", "TEAM_NAME_CHANGE", "DELETE_TEAM", "DELETE_MEMBER",
              "NEW_MARITAL_STATUS", "CHANGE_PHONE", "CHANGE_ADDRESS_IN_TOWN", "CHANGE_CITY",
              "CHANGE_COUNTRY", "CHANGE_GENDER", "CHANGE_TEAM", "CHANGE_ROLE", "ANNIVERSARY")

# Entity classes an action can name, each with its own table.
CLASSES = ("Member", "Team", "Address")
