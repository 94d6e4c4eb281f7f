"""Source table schemas. All columns are nullable, and any table may contain duplicate rows."""

REMOTE_COLUMNS = "array<struct<name:string,type:string,mode:string>>"

SCHEMAS: dict[str, dict[str, str]] = {
    # One row per agent leg of a conversation.
    "segments": {
        "conversation_id": "string",
        "conversation_date": "date",
        "queue_name": "string",
        "factory_name": "string",
        "originating_direction_type": "string",
        "talk_time_second": "bigint",
        "held_time_second": "bigint",
        "message_type": "string",
        "agent_bp_number": "bigint",
    },
    # One row per virtual assistant session.
    "bot_sessions": {
        "conversation_id": "string",
        "entity_id": "string",
        "customer_id": "string",
        "conversation_start_datetime": "timestamp_ntz",
        "market_code": "string",
        "channel_type": "string",
        "is_voicebot": "bigint",
        "is_has_queue": "bigint",
        "originating_direction_type": "string",
        "intent_type": "string",
        "category_voicebot_typification": "string",
        "voicebot_category_process": "string",
    },
    # Categories assigned by speech analytics to one agent's part of a conversation.
    "post_call": {
        "conversation_id": "string",
        "conversation_id_original": "string",
        "first_category": "string",
        "second_category": "string",
        "third_category": "string",
        "load_datetime": "timestamp_ntz",
    },
    # Support ticket records. A ticket can have several.
    "claims": {
        "ticket_id": "string",
        "created_dt": "timestamp_ntz",
        "solved_dt": "timestamp_ntz",
        "agent_group_name": "string",
        "contact_form_name": "string",
        "tag_list": "string",
        "agent_name": "string",
        "subject_desc": "string",
        "factory_name": "string",
        "language_name": "string",
        "claim_ai_typification": "string",
        "claim_ai_subtypification": "string",
    },
    # Weighted contacts per channel.
    "volume_facts": {"canal": "string", "call_date": "date", "factor": "double"},
    # Manually maintained queue lookup table.
    "skills": {
        "nombre_de_cola": "string",
        "canal_de_atencion": "string",
        "departamento_sag": "string",
        "division": "string",
        "fabrica": "string",
        "id_cola": "bigint",
        "cola_con_demanda": "string",
        "jefatura": "string",
        "subgerente": "string",
        "gerencia": "string",
        "script": "string",
        "id_script": "bigint",
    },
    # Manually maintained mapping from queue or ticket team to country.
    "queue_country": {"sagg": "string", "country": "string"},
    # Catalog of registered remote tables.
    "table_metadata": {
        "id": "bigint",
        "short_name": "string",
        "project_id": "string",
        "dataset_id": "string",
        "table_id": "string",
        "description": "string",
        "schema_json": REMOTE_COLUMNS,
        "tags": "array<string>",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    # Catalog of saved SQL queries.
    "saved_queries": {
        "id": "bigint",
        "name": "string",
        "description": "string",
        "sql_query": "string",
        "tags": "array<string>",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    # Unvalidated change requests for the two catalogs.
    "table_changes": {
        "change_id": "bigint",
        "change_kind": "string",
        "entry_id": "bigint",
        "short_name": "string",
        "description": "string",
        "tags_text": "string",
        "full_table_id": "string",
        "schema_json": REMOTE_COLUMNS,
        "requested_at": "timestamp",
    },
    "query_changes": {
        "change_id": "bigint",
        "change_kind": "string",
        "entry_id": "bigint",
        "name": "string",
        "description": "string",
        "tags_text": "string",
        "sql_query": "string",
        "requested_at": "timestamp",
    },
}

# The conversation ID column and the time column of each contact feed.
FEED_IDS = {
    "segments": "conversation_id",
    "bot_sessions": "conversation_id",
    "post_call": "conversation_id",
    "claims": "ticket_id",
}
FEED_TIMES = {
    "segments": "conversation_date",
    "bot_sessions": "conversation_start_datetime",
    "post_call": "load_datetime",
    "claims": "created_dt",
}


def schema_ddl(table_name: str) -> str:
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table_name].items()
    )
