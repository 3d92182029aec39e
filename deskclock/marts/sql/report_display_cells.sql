SELECT report_name, row_no, column_name, cell
FROM (
    SELECT
        'report_resolution_level' AS report_name,
        row_number() OVER (ORDER BY resolution_level)::INT AS row_no,
        coalesce(format('{:,.2f}', COLUMNS([
            'avg_resolution_time_minutes', 'median_resolution_time_minutes', 'avg_queue_minutes',
            'avg_ai_service_minutes', 'avg_human_service_minutes', 'avg_first_reply_time_minutes',
            'avg_first_human_reply_time_minutes'
        ])), '-'),
        coalesce(COLUMNS([
            'resolution_level', 'conversations', 'resolved_conversations', 'reopened_conversations'
        ])::VARCHAR, '-')
    FROM report_resolution_level
    UNION ALL BY NAME
    SELECT
        'report_human_wait_by_team' AS report_name,
        place::INT AS row_no,
        coalesce(format('{:,.2f}', COLUMNS([
            'avg_human_wait_until_first_reply_minutes',
            'median_human_wait_until_first_reply_minutes', 'avg_minutes_until_human_assignment',
            'avg_resolution_time_minutes'
        ])), '-'),
        coalesce(COLUMNS([
            'account_name', 'team_name', 'escalated_conversations'
        ])::VARCHAR, '-')
    FROM ranked_teams
    WHERE place <= 15
    UNION ALL BY NAME
    SELECT
        'report_human_wait_by_agent' AS report_name,
        row_number() OVER (
            ORDER BY avg_human_wait_until_first_reply_minutes DESC, instance, agent_user_id
        )::INT AS row_no,
        coalesce(format('{:,.2f}', COLUMNS([
            'avg_human_wait_until_first_reply_minutes',
            'median_human_wait_until_first_reply_minutes', 'avg_minutes_until_human_assignment'
        ])), '-'),
        coalesce(COLUMNS([
            'instance', 'agent_user_id', 'agent_name', 'escalated_conversations',
            'escalated_conversations_with_human_reply', 'conversations_with_quality_issue'
        ])::VARCHAR, '-')
    FROM report_human_wait_by_agent
    QUALIFY row_no <= 20
) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (report_name, row_no))))
