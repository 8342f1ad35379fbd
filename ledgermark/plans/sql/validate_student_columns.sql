WITH lines AS (FROM exam_csv_lines),
layout AS (
    SELECT MAP {
        'hours_studied': 'int', 'attendance': 'double', 'parental_involvement': '20', 'access_to_resources': '20',
        'extracurricular_activities': '10', 'sleep_hours': 'double', 'previous_scores': 'double',
        'motivation_level': '20', 'internet_access': '20', 'tutoring_sessions': 'int', 'family_income': '20',
        'teacher_quality': '20', 'school_type': '20', 'peer_influence': '10', 'physical_activity': 'int',
        'learning_disabilities': '10', 'parental_education_level': '50', 'distance_from_home': '20',
        'gender': '10', 'exam_score': 'double'
    } AS kinds
)
FROM {{line_faults}}
